WITH ${views}
SELECT ${view_columns}
FROM flow_view
