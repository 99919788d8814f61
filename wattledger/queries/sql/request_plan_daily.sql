SELECT endpoint_id, DATE '2025-11-03' + ifnull(date_offset, 0) AS target_date,
       if(url_builder_fn IS NULL, url_template, ${built_url}) AS url, http_headers
FROM api_endpoint LEFT JOIN url_builder ON builder_fn = url_builder_fn
WHERE is_active
