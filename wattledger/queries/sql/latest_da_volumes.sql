WITH ${views}
SELECT ${view_columns}
FROM volume_view
