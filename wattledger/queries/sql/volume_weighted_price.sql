WITH ${latest_rows},
matched AS (
    SELECT market, area_code, date_trunc('month', delivery_date)::DATE AS month_start, price,
           buy_mwh::DOUBLE * (epoch_us(delivery_end) - epoch_us(delivery_start)) / 3.6e9 AS energy
    FROM current_price JOIN latest_volume USING (market, delivery_date, area_code, delivery_start, delivery_end)
    WHERE buy_mwh IS NOT NULL AND delivery_end > delivery_start
)
SELECT market, area_code, month_start, count(*) AS periods, sum(energy) AS energy_mwh,
       sum(price * energy) AS turnover, sum(price * energy) / nullif(sum(energy), 0) AS weighted_price
FROM matched
GROUP BY ALL
