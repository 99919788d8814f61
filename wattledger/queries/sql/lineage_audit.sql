WITH ${sized_batches}
SELECT ifnull(l.batch_id, b.batch_id) AS batch_id, l.request_id,
       CASE WHEN l.request_id IS NULL THEN 'unlogged'
            WHEN b.batch_id IS NULL THEN 'batch_missing'
            WHEN l.delivery_date IS DISTINCT FROM b.delivery_date THEN 'date_differs'
            WHEN record_count IS DISTINCT FROM stored_rows THEN 'count_differs'
       END AS finding,
       feed, record_count AS logged_rows, stored_rows
FROM (FROM api_request_log WHERE batch_id IS NOT NULL) l FULL JOIN sized b ON b.batch_id = l.batch_id
WHERE finding IS NOT NULL
