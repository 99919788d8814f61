WITH ${after_processing},
${views}
SELECT ${view_columns}
FROM combined_view
