-- The values that latency_quantiles summarises.
SELECT parser_fn, status_code, list_sort(list(epoch_us(created) - epoch_us(requested_at))) AS latencies
FROM api_request_log
JOIN api_endpoint USING (endpoint_id)
JOIN (SELECT DISTINCT * FROM http_response) ON id = request_id
WHERE created >= requested_at
GROUP BY ALL
