WITH ${latest_rows},
hourly AS (
    SELECT market, area_code, epoch_us(delivery_start) // 3600000000 AS hour, avg(price) AS price
    FROM current_price GROUP BY ALL
),
days AS (
    SELECT DISTINCT market, area_code, timezone('Europe/Oslo', to_timestamp(hour * 3600))::DATE AS day FROM hourly
),
grid AS (
    SELECT market, area_code,
           unnest(range(epoch_us(timezone('Europe/Oslo', day::TIMESTAMP)) // 3600000000,
                        epoch_us(timezone('Europe/Oslo', (day + 1)::TIMESTAMP)) // 3600000000)) AS slot
    FROM days
)
SELECT g.market, g.area_code, to_timestamp(slot * 3600) AS hour_start,
       CASE WHEN slot - hour <= 6 THEN price END AS price,
       CASE WHEN slot - hour <= 6 THEN (slot - hour)::INT END AS age_hours
FROM grid g ASOF LEFT JOIN hourly h ON h.market = g.market AND h.area_code = g.area_code AND slot >= hour
