WITH ${latest_rows},
area_days AS (
    SELECT *, epoch_us(timezone('Europe/Oslo', delivery_date::TIMESTAMP)) AS opens,
           epoch_us(timezone('Europe/Oslo', (delivery_date + 1)::TIMESTAMP)) AS closes
    FROM (SELECT DISTINCT market, delivery_date, area_code
          FROM da_price_hourly JOIN ranked USING (batch_id) WHERE feed = 'price')
),
-- Between two neighbouring bounds, time is covered while more periods have started than ended.
bounds AS (
    SELECT market, delivery_date, area_code,
           unnest([epoch_us(delivery_start), epoch_us(delivery_end)]) AS instant, unnest([1, -1]) AS step
    FROM current_price WHERE delivery_end > delivery_start
),
stretches AS (
    SELECT *, sum(step) OVER in_time AS open_periods, lead(instant) OVER in_time AS next_instant
    FROM bounds WINDOW in_time AS (PARTITION BY market, delivery_date, area_code ORDER BY instant)
)
SELECT market, delivery_date, area_code, ((closes - opens) // 60000000)::INT AS day_minutes,
       (ifnull(sum(greatest(least(next_instant, closes) - greatest(instant, opens), 0)) FILTER (open_periods > 0), 0)
           // 60000000)::INT AS covered_minutes,
       covered_minutes = day_minutes AS is_complete
FROM area_days LEFT JOIN stretches USING (market, delivery_date, area_code)
GROUP BY market, delivery_date, area_code, opens, closes
