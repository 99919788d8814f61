-- The tables with the accepted bodies stored under the batch ids in new_ids.
new_rows AS (SELECT * FROM accepted_entries JOIN new_ids USING (request_id)),
da_batch AS (
    SELECT batch_id, feed, market, delivery_date, delivery_area, currency FROM da_batch
    UNION ALL
    SELECT batch_id, feed, market, delivery_date, delivery_area, currency FROM accepted JOIN new_ids USING (request_id)
),
da_price_hourly AS (
    FROM da_price_hourly UNION ALL
    SELECT batch_id, delivery_start, delivery_end, area, numbers[1] FROM new_rows WHERE feed = 'price'
),
da_idx_price_hourly AS (
    FROM da_idx_price_hourly UNION ALL
    SELECT batch_id, delivery_start, delivery_end, area, numbers[1] FROM new_rows WHERE feed = 'index'
),
da_vol_hourly AS (
    FROM da_vol_hourly UNION ALL
    SELECT batch_id, delivery_start, delivery_end, area, numbers[1], numbers[2] FROM new_rows WHERE feed = 'volume'
),
da_capacity_hourly AS (
    FROM da_capacity_hourly UNION ALL
    SELECT batch_id, delivery_start, delivery_end, area, numbers[1], export_area, numbers[2]
    FROM new_rows WHERE feed = 'capacity'
),
da_flow_hourly AS (
    FROM da_flow_hourly UNION ALL
    SELECT batch_id, delivery_start, delivery_end, area, numbers[1], numbers[2], numbers[3]
    FROM new_rows WHERE feed = 'flow'
),
api_request_log AS (
    SELECT * FROM api_request_log ANTI JOIN (FROM judged WHERE is_pending) USING (request_id)
    UNION ALL
    SELECT l.* REPLACE (
        now() AS processed_at, error IS NULL AS success, ifnull(error, note) AS note,
        if(error IS NULL, row_count, record_count) AS record_count
    )
    FROM api_request_log l JOIN judged j ON j.request_id = l.request_id AND is_pending
)
