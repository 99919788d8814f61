SELECT DISTINCT id, endpoint_id, success IS NULL AS unresolved, status_code, content, error_msg, created
FROM http_response JOIN api_request_log ON request_id = id
