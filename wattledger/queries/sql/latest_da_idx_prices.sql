WITH ${views}
SELECT ${view_columns}
FROM (SELECT * RENAME (uk_idx_gbp AS uk_gbp, no2_idx_gbp AS no2_gbp) FROM index_view)
