SELECT DISTINCT request_id, endpoint_id, parser_fn
FROM http_response JOIN api_request_log ON request_id = id JOIN api_endpoint USING (endpoint_id)
WHERE status_code = 200 AND processed_at IS NULL
