WITH ${after_processing},
${views},
${status}
SELECT * EXCLUDE (request_date, problems), ifnull(len(problems), 0) AS issue_count,
       CASE WHEN least(total_logged, total_processed, total_success, total_successful_inserts) >= 6 THEN 'success'
            WHEN problems IS NOT NULL THEN 'alert'
            ELSE 'silent'
       END AS outcome,
       (outcome = 'success')::INT * (
           SELECT count(*) FROM combined_view c WHERE c.market = s.market AND delivery_date = request_date + 1
       ) AS published_rows
FROM day_status s
WHERE market IS NOT NULL AND request_date = DATE '2025-11-02'
