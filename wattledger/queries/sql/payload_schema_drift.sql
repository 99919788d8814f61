WITH ${json_bodies},
objects AS (
    SELECT parser_fn, body, created, count(*) OVER (PARTITION BY parser_fn) AS parser_bodies
    FROM json_bodies JOIN api_request_log ON request_id = id JOIN api_endpoint USING (endpoint_id)
    WHERE status_code = 200 AND json_type(body) = 'OBJECT'
)
SELECT parser_fn, m.key AS json_key,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(m.type)
            ELSE 'number'
       END AS value_kind,
       count(*) AS bodies, parser_bodies, min(created) AS first_seen, max(created) AS last_seen
FROM objects, json_each(body) m
GROUP BY ALL
