WITH ${views},
all_views AS (
    SELECT 'latest_da_prices' AS view_name, * FROM price_view
    UNION ALL BY NAME SELECT 'latest_da_idx_prices' AS view_name, * FROM index_view
    UNION ALL BY NAME SELECT 'latest_da_volumes' AS view_name, * FROM volume_view
    UNION ALL BY NAME SELECT 'latest_da_capacity' AS view_name, * FROM capacity_view
    UNION ALL BY NAME SELECT 'latest_da_flow' AS view_name, * FROM flow_view
),
labelled AS (SELECT ${view_columns}, list_value(*COLUMNS('_(gbp|mwh)$')) AS measures FROM all_views)
SELECT view_name, market, delivery_date, count(*) AS row_count,
       sum(list_count(measures))::BIGINT AS value_count, sum(list_sum(measures)) AS value_sum,
       min(delivery_start) AS first_start, max(delivery_end) AS last_end,
       count(DISTINCT time_window_gmt) AS labels
FROM labelled
GROUP BY ALL
