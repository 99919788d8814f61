WITH ${latest_rows},
overlapping AS (
    SELECT market, delivery_date, area_code, i.delivery_start, (price::DECIMAL(38, 6) * 1000000)::HUGEINT AS units,
           epoch_us(least(i.delivery_end, p.delivery_end))
               - epoch_us(greatest(i.delivery_start, p.delivery_start)) AS weight
    FROM latest_index i JOIN current_price p USING (market, delivery_date, area_code)
    WHERE i.delivery_end IS NOT NULL AND p.delivery_end IS NOT NULL AND weight > 0
),
-- Whole millionths, so that the rounding is exact.
means AS (
    SELECT market, delivery_date, area_code, delivery_start, count(*) AS periods, sum(units * weight) AS total,
           sign(total) * ((2 * abs(total) + sum(weight)) // (2 * sum(weight))) AS mean_units
    FROM overlapping GROUP BY market, delivery_date, area_code, delivery_start
)
SELECT market, delivery_date, area_code, delivery_start, price_index, ifnull(periods, 0) AS periods,
       (mean_units::DECIMAL(24, 0) * 0.000001)::DECIMAL(18, 6) AS auction_price,
       price_index::DECIMAL(38, 6) - auction_price AS basis
FROM latest_index LEFT JOIN means USING (market, delivery_date, area_code, delivery_start)
WHERE price_index IS NOT NULL
