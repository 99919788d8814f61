SELECT DISTINCT request_id, id IS NOT NULL AS answered, status_code, strlen(content) AS content_bytes,
       sha256(content) AS content_sha256
FROM api_request_log LEFT JOIN http_response ON id = request_id
WHERE processed_at IS NULL AND url IS NOT NULL
