WITH spans AS (
    SELECT area_code, count(*) AS row_count, min(delivery_start) AS min_date, max(delivery_start) AS max_date
    FROM da_price_hourly GROUP BY ALL
)
SELECT *, date_diff('day', timezone('UTC', min_date), timezone('UTC', max_date))::INT AS num_days,
       CASE WHEN num_days > 0 THEN row_count // num_days END AS hours_per_day
FROM spans
