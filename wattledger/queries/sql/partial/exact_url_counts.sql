-- The numbers that distinct_urls estimates.
SELECT parser_fn, month_start, count(*) AS requests, count(DISTINCT url) AS distinct_urls
FROM (SELECT *, date_trunc('month', timezone('UTC', requested_at))::DATE AS month_start FROM api_request_log)
JOIN api_endpoint USING (endpoint_id)
WHERE url IS NOT NULL AND month_start IS NOT NULL
GROUP BY parser_fn, ROLLUP (month_start)
