-- The curves that price_shape_clusters groups.
WITH ${latest_rows},
hourly AS (
    SELECT market, delivery_date, area_code, hour(timezone('Europe/Oslo', delivery_start)) AS hour, avg(price) AS price
    FROM current_price GROUP BY ALL
)
SELECT market, delivery_date, area_code, list(price ORDER BY hour) AS curve
FROM hourly
GROUP BY ALL
HAVING count(*) = 24 AND min(price) < max(price)
