-- daily_alerts without its alert ids.
WITH ${status},
days AS (
    SELECT market, unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE AS request_date
    FROM day_status WHERE market IS NOT NULL GROUP BY market
)
SELECT market, request_date AS alert_date, coalesce(COLUMNS('^total_'), 0), ifnull(problems, []) AS issues
FROM days NATURAL LEFT JOIN day_status
WHERE (least(total_logged, total_processed, total_success, total_successful_inserts) >= 6) IS NOT TRUE
