WITH loaded AS (
    SELECT endpoint_id, delivery_date AS target_date
    FROM api_request_log
    WHERE success AND record_count > 0 AND delivery_date IS NOT NULL AND batch_id IN (SELECT batch_id FROM da_batch)
),
missing AS (
    SELECT endpoint_id,
           unnest(generate_series(min(target_date), DATE '2025-11-01', INTERVAL 1 DAY))::DATE AS target_date
    FROM loaded GROUP BY endpoint_id
    EXCEPT FROM loaded
),
runs AS (
    SELECT *, target_date - row_number() OVER (PARTITION BY endpoint_id ORDER BY target_date)::INT AS run FROM missing
)
SELECT endpoint_id, target_date AS missing_date, count(*) OVER (PARTITION BY endpoint_id, run)::INT AS gap_days,
       ${built_url} AS url
FROM runs JOIN api_endpoint USING (endpoint_id) JOIN url_builder ON builder_fn = url_builder_fn
WHERE is_active AND market IS NOT NULL AND areas IS NOT NULL
