${latest_rows},
price_view AS (
    SELECT market, delivery_date, delivery_start, delivery_end,
           any_value(price) FILTER (area_code = 'UK') AS uk_gbp,
           any_value(price) FILTER (area_code = 'NO2') AS no2_gbp
    FROM latest_price GROUP BY ALL
),
index_view AS (
    SELECT market, delivery_date, delivery_start, delivery_end,
           any_value(price_index) FILTER (area_code = 'UK') AS uk_idx_gbp,
           any_value(price_index) FILTER (area_code = 'NO2') AS no2_idx_gbp
    FROM latest_index GROUP BY ALL
),
volume_view AS (
    SELECT market, delivery_date, delivery_start, delivery_end,
           any_value(buy_mwh) FILTER (area_code = 'NO2') AS no2_buy_mwh,
           any_value(sell_mwh) FILTER (area_code = 'NO2') AS no2_sell_mwh,
           any_value(buy_mwh) FILTER (area_code = 'UK') AS uk_buy_mwh,
           any_value(sell_mwh) FILTER (area_code = 'UK') AS uk_sell_mwh
    FROM latest_volume GROUP BY ALL
),
capacity_view AS (
    SELECT market, delivery_date, delivery_start, delivery_end,
           import_value AS no2_to_uk_mwh, export_value AS uk_to_no2_mwh
    FROM latest_capacity WHERE day_rank = 1
),
flow_view AS (
    SELECT market, delivery_date, delivery_start, delivery_end,
           any_value(flow_export) FILTER (delivery_area = 'NO2') AS no2_total_export_mwh,
           any_value(flow_import) FILTER (delivery_area = 'NO2') AS no2_total_import_mwh,
           any_value(flow_export) FILTER (delivery_area = 'UK') AS uk_total_export_mwh,
           any_value(flow_import) FILTER (delivery_area = 'UK') AS uk_total_import_mwh
    FROM latest_flow GROUP BY ALL
),
combined_view AS (
    SELECT *
    FROM price_view
    NATURAL LEFT JOIN index_view
    NATURAL LEFT JOIN volume_view
    NATURAL LEFT JOIN capacity_view
    NATURAL LEFT JOIN flow_view
)
