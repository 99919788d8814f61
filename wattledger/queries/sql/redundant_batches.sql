WITH ${ranked_batches},
contents AS (
    SELECT batch_id,
           list((delivery_start, area_code, delivery_end, price) ORDER BY delivery_start, area_code) AS cells
    FROM da_price_hourly GROUP BY ALL
)
SELECT batch_id, market, delivery_date,
       min(batch_id) OVER (PARTITION BY market, delivery_date, cells) AS first_batch_id
FROM ranked LEFT JOIN contents USING (batch_id)
WHERE feed = 'price'
QUALIFY batch_id > first_batch_id
