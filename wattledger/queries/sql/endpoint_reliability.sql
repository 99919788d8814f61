WITH monthly AS (
    SELECT *, date_trunc('month', timezone('UTC', requested_at))::DATE AS month_start,
           CASE WHEN success THEN (epoch_us(processed_at) - epoch_us(requested_at)) / 1e6 END AS delay
    FROM api_request_log JOIN api_endpoint USING (endpoint_id)
    WHERE requested_at IS NOT NULL
),
notes AS (
    SELECT endpoint_id, month_start, note AS top_note
    FROM monthly WHERE NOT success AND note IS NOT NULL
    GROUP BY endpoint_id, month_start, note
    QUALIFY row_number() OVER (PARTITION BY endpoint_id, month_start ORDER BY count(*) DESC, note) = 1
)
SELECT endpoint_id, month_start, code, count(*) AS requests,
       count(*) FILTER (success) AS succeeded,
       count(*) FILTER (NOT success) AS failed,
       count(*) FILTER (success IS NULL) AS unresolved,
       count(*) FILTER (delay > 600) AS late,
       median(delay) AS median_delay, top_note
FROM monthly LEFT JOIN notes USING (endpoint_id, month_start)
GROUP BY ALL
