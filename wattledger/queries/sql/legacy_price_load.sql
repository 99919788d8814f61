WITH ${parsed_bodies}
SELECT request_id, status_code, error IS NULL AS success, error AS note,
       if(error IS NULL, row_count, 0)::BIGINT AS stored_rows,
       CASE WHEN error IS NULL THEN measure_sum END AS price_sum
FROM judged JOIN api_request_log USING (request_id)
WHERE feed = 'price' AND processed_at IS NULL
