WITH ${views}
SELECT ${view_columns}
FROM combined_view
WHERE delivery_date = DATE '2025-10-26'
