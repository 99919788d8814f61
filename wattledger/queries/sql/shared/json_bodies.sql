-- Each response once; body is null unless the content is one JSON value without repeated keys.
-- A variant keeps one value per key, so a body that repeats a key comes back from it with fewer keys.
json_bodies AS (
    SELECT * REPLACE (
        CASE WHEN len(split(json(body), '":')) = len(split(ifnull(body::VARIANT::JSON, 'null'), '":')) THEN body END
            AS body
    )
    FROM (SELECT DISTINCT *, TRY_CAST(nullif(content, '') AS JSON) AS body FROM http_response)
)
