-- The last of the run_days, on a log that holds only their requests.
recorded AS (
    SELECT DISTINCT ON (url) url, r.* FROM api_request_log JOIN http_response r ON id = request_id ORDER BY id DESC
),
planned AS (
    SELECT row_number() OVER (ORDER BY run_date, endpoint_id) AS request_id, endpoint_id, market, run_date,
           run_date + ifnull(date_offset, 0) AS target_date,
           if(url_builder_fn IS NULL, url_template, ${built_url}) AS url
    FROM run_days, api_endpoint LEFT JOIN url_builder ON builder_fn = url_builder_fn
    WHERE is_active
),
http_response AS (
    SELECT request_id AS id, status_code, content, error_msg, created FROM planned JOIN recorded USING (url)
),
api_request_log AS (
    (FROM api_request_log LIMIT 0)
    UNION ALL BY NAME
    SELECT request_id, endpoint_id, timezone('UTC', run_date + TIME '09:05:00') AS requested_at FROM planned
)
FROM (
    WITH ${after_processing},
    ${views},
    ${status},
    next_day AS (
        SELECT market, delivery_date - 1 AS request_date, count(*) AS size,
               sum(list_sum([*COLUMNS('_gbp$|_mwh$')])) AS total
        FROM combined_view GROUP BY ALL
    )
    SELECT request_date AS run_date, market,
           (SELECT count(*) FROM planned p JOIN recorded USING (url)
            WHERE p.market = s.market AND p.run_date = s.request_date) AS answered,
           total_logged, total_processed, total_success, total_successful_inserts,
           ifnull(len(problems), 0) AS issue_count,
           CASE WHEN least(total_logged, total_processed, total_success, total_successful_inserts) >= 6 THEN 'success'
                WHEN problems IS NOT NULL THEN 'alert'
                ELSE 'silent'
           END AS outcome,
           if(outcome = 'success', ifnull(size, 0), 0) AS published_rows,
           if(outcome = 'success', total, NULL) AS published_sum
    FROM day_status s LEFT JOIN next_day USING (market, request_date)
    WHERE market IS NOT NULL AND request_date = (SELECT max(run_date) FROM run_days)
)
