WITH ${json_bodies}
SELECT id, status_code, strlen(content) AS content_bytes,
       CASE WHEN ifnull(content, '') = '' THEN 'none'
            WHEN body IS NULL THEN 'invalid'
            WHEN json_type(body) IN ('OBJECT', 'ARRAY') THEN lower(json_type(body))
            ELSE 'scalar'
       END AS body_kind,
       CASE WHEN json_type(body, '$.market') = 'VARCHAR' THEN body ->> 'market' END AS market,
       CASE WHEN json_type(body, '$.deliveryDateCET') = 'VARCHAR' THEN body ->> 'deliveryDateCET'
       END AS delivery_date_text
FROM json_bodies
