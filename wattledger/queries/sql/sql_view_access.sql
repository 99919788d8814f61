WITH ${views}
SELECT ${view_columns}
FROM price_view
ORDER BY delivery_start, market, delivery_date, delivery_end NULLS LAST
LIMIT 100
