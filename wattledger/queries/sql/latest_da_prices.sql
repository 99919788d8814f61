WITH ${views}
SELECT ${view_columns}
FROM price_view
