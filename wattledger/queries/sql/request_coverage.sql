WITH ${url_parameters}
SELECT success, delivery_area, count(*) AS request_count,
       min(delivery_date) AS min_date, max(delivery_date) AS max_date
FROM url_parameters JOIN api_endpoint USING (endpoint_id)
WHERE parser_fn = 'parse_da_flow'
GROUP BY ALL
