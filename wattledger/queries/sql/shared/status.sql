${issues},
day_status AS (
    SELECT market, request_date,
           count(*) AS total_logged,
           count(processed_at) AS total_processed,
           count(*) FILTER (success) AS total_success,
           count(*) FILTER (record_count % 24 = 0) AS total_successful_inserts,
           list(issue ORDER BY request_id) FILTER (complaint IS NOT NULL) AS problems
    FROM judged_requests LEFT JOIN api_endpoint USING (endpoint_id)
    WHERE request_date IS NOT NULL
    GROUP BY ALL
)
