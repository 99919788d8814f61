SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created))) AS hour_start, status_code,
       count(*) AS responses, sum(ifnull(strlen(content), 0))::BIGINT AS content_bytes,
       count(*) FILTER (ifnull(content, '') = '') AS empty_bodies
FROM (SELECT DISTINCT * FROM http_response)
WHERE created IS NOT NULL
GROUP BY ALL
