period_measures AS (
    SELECT 'price' AS feed, batch_id, price AS measure FROM da_price_hourly
    UNION ALL SELECT 'index', batch_id, price_index FROM da_idx_price_hourly
    UNION ALL SELECT 'volume', batch_id, buy_mwh FROM da_vol_hourly
    UNION ALL SELECT 'capacity', batch_id, import_value FROM da_capacity_hourly
    UNION ALL SELECT 'flow', batch_id, flow_import FROM da_flow_hourly
),
sized AS (
    SELECT b.*, count(p.batch_id) AS stored_rows, sum(measure) AS measure_sum
    FROM da_batch b LEFT JOIN period_measures p ON p.feed = b.feed AND p.batch_id = b.batch_id
    GROUP BY ALL
)
