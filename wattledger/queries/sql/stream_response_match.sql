SELECT DISTINCT request_id, endpoint_id,
       CASE WHEN id IS NULL THEN 'missing'
            WHEN created IS NULL THEN 'undated'
            WHEN created > requested_at + INTERVAL 300 SECOND THEN 'late'
            ELSE 'on_time'
       END AS arrival,
       status_code, epoch_us(created) - epoch_us(requested_at) AS wait_micros
FROM api_request_log LEFT JOIN http_response ON id = request_id
WHERE requested_at IS NOT NULL
