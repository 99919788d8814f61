WITH ${latest_rows}
SELECT market, area_code, count(*) AS periods,
       CASE WHEN min(price) < max(price) THEN regr_slope(buy_mwh, price) END AS slope,
       CASE WHEN min(price) < max(price) THEN regr_intercept(buy_mwh, price) END AS intercept,
       CASE WHEN min(price) < max(price) AND min(buy_mwh) < max(buy_mwh) THEN corr(buy_mwh, price) ** 2
       END AS r_squared
FROM current_price JOIN latest_volume USING (market, delivery_date, area_code, delivery_start)
WHERE buy_mwh IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 24
