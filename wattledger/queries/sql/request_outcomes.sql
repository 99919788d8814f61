WITH ${after_processing}
SELECT request_id, endpoint_id, success, note
FROM api_request_log SEMI JOIN (FROM judged WHERE is_pending) USING (request_id)
