WITH ${latest_rows},
known AS (
    SELECT market, b.delivery_date, max(batch_id) AS batch_id
    FROM ranked b JOIN api_request_log USING (batch_id)
    WHERE feed = 'price' AND success AND timezone('UTC', processed_at) <= b.delivery_date - INTERVAL 12 HOUR
    GROUP BY ALL
)
SELECT market, delivery_date, area_code, delivery_start, k.batch_id, k.price AS known_price,
       l.price AS latest_price, k.price IS DISTINCT FROM l.price AS revised
FROM (FROM known JOIN da_price_hourly USING (batch_id)) k
LEFT JOIN latest_price l USING (market, delivery_date, area_code, delivery_start)
