WITH ${latest_rows}
SELECT grain, market, CASE WHEN grain LIKE 'area%' THEN area_code END AS area_code,
       CASE WHEN grain LIKE '%month' THEN date_trunc('month', delivery_date)::DATE END AS month_start,
       count(*) AS periods, count(*) FILTER (price < 0) AS negative_periods, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, unnest(['area_month', 'area', 'month', 'market']) AS grain FROM current_price)
GROUP BY 1, 2, 3, 4
