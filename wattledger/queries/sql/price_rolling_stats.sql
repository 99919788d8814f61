WITH ${latest_rows}
SELECT market, area_code, d.delivery_date,
       avg(price) FILTER (p.delivery_date = d.delivery_date) AS day_mean,
       avg(price) FILTER (p.delivery_date = d.delivery_date - 1) AS previous_mean,
       count(*) AS week_periods, avg(price) AS week_mean, stddev_samp(price) AS week_stddev
FROM (SELECT DISTINCT market, area_code, delivery_date FROM current_price) d
JOIN current_price p USING (market, area_code)
WHERE p.delivery_date BETWEEN d.delivery_date - 6 AND d.delivery_date
GROUP BY ALL
