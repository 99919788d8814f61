WITH ${views}
SELECT ${view_columns}
FROM combined_view
