SELECT * FROM api_request_log WHERE success IS NULL
