-- The values that price_quantiles summarises.
WITH ${latest_rows}
SELECT area_code, currency, list_sort(list(price)) AS prices
FROM current_price
GROUP BY ALL
