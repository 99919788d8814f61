WITH ${latest_rows}
SELECT market, a.area_code AS area_a, b.area_code AS area_b, count(*) AS periods,
       count(*) FILTER (a.price = b.price) AS equal_periods, avg(abs(a.price - b.price)) AS mean_abs_spread,
       CASE WHEN min(a.price) < max(a.price) AND min(b.price) < max(b.price) THEN corr(a.price, b.price)
       END AS correlation
FROM current_price a JOIN current_price b USING (market, delivery_date, delivery_start)
WHERE a.area_code < b.area_code
GROUP BY ALL
HAVING count(*) >= 24
