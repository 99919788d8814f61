WITH ${parsed_bodies},
taken AS (FROM judged WHERE feed = 'intraday' AND is_pending)
SELECT request_id, feed_error AS error, market, delivery_date, delivery_start, delivery_end, area AS area_code,
       numbers[1] AS intraday_price
FROM taken LEFT JOIN entries USING (request_id)
WHERE feed_error IS NULL
UNION ALL BY NAME
SELECT request_id, feed_error AS error FROM taken WHERE feed_error IS NOT NULL
