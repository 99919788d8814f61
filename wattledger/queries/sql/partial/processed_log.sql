-- The log after process_responses, with null in place of the new batch ids.
WITH ${after_processing}
SELECT request_id, processed_at IS NOT NULL AS processed, success, note,
       CASE WHEN a.request_id IS NULL THEN batch_id END AS batch_id,
       ifnull(a.delivery_date, l.delivery_date) AS delivery_date, record_count
FROM api_request_log l LEFT JOIN accepted a USING (request_id)
