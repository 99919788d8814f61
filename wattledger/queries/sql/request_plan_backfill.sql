SELECT endpoint_id, target_date, ${built_url} AS url, http_headers
FROM (SELECT *, unnest(generate_series(DATE '2025-03-29', DATE '2025-06-02', INTERVAL 1 DAY))::DATE AS target_date
      FROM api_endpoint WHERE parser_fn = 'parse_da_flow')
LEFT JOIN url_builder ON builder_fn = url_builder_fn
