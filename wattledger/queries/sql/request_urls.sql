SELECT endpoint_id, target_date AS delivery_date, ${built_url} AS url
FROM (SELECT DISTINCT endpoint_id, delivery_date AS target_date FROM api_request_log WHERE delivery_date IS NOT NULL)
JOIN api_endpoint USING (endpoint_id)
LEFT JOIN url_builder ON builder_fn = url_builder_fn
