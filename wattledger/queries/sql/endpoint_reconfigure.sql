WITH reconfigured AS (
    SELECT * REPLACE (
               if(parser_fn = 'parse_da_idx_price', false, is_active) AS is_active,
               if(parser_fn = 'parse_da_flow', '{"Accept": "application/json", "Accept-Language": "en"}', http_headers)
                   AS http_headers
           ),
           e.is_active AS was_active, e.http_headers AS old_headers,
           DATE '2025-11-03' + ifnull(date_offset, 0) AS target_date
    FROM api_endpoint e LEFT JOIN url_builder ON builder_fn = url_builder_fn
)
SELECT endpoint_id, code, is_active, http_headers,
       is_active IS DISTINCT FROM was_active OR http_headers IS DISTINCT FROM old_headers AS changed,
       is_active IS TRUE AS queued,
       CASE WHEN is_active THEN if(url_builder_fn IS NULL, url_template, ${built_url}) END AS url,
       CASE WHEN is_active THEN http_headers END AS queued_headers
FROM reconfigured
