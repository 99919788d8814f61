WITH ${views}
SELECT ${view_columns}
FROM capacity_view
