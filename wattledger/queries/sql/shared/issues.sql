judged_requests AS (
    SELECT *, timezone('UTC', requested_at)::DATE AS request_date,
           CASE WHEN processed_at IS NULL THEN 'never processed'
                WHEN NOT success THEN format('parser‐error ({})', ifnull(note, 'no detail'))
                WHEN record_count % 24 <> 0 THEN format('hourly-insert-error ({})', ifnull(note, 'no detail'))
           END AS complaint,
           endpoint_id || ': ' || complaint AS issue
    FROM api_request_log
)
