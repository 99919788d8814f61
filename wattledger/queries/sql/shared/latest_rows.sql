${ranked_batches},
latest_price AS (
    SELECT market, delivery_date, currency, p.*
    FROM da_price_hourly p JOIN ranked USING (batch_id) WHERE feed = 'price' AND day_rank = 1
),
latest_index AS (
    SELECT market, delivery_date, p.*
    FROM da_idx_price_hourly p JOIN ranked USING (batch_id) WHERE feed = 'index' AND day_rank = 1
),
latest_volume AS (
    SELECT market, delivery_date, p.*
    FROM da_vol_hourly p JOIN ranked USING (batch_id) WHERE feed = 'volume' AND day_rank = 1
),
latest_capacity AS (
    SELECT market, delivery_date, delivery_area, day_rank, p.*
    FROM da_capacity_hourly p JOIN ranked USING (batch_id) WHERE feed = 'capacity' AND area_rank = 1
),
latest_flow AS (
    SELECT market, delivery_date, delivery_area, p.*
    FROM da_flow_hourly p JOIN ranked USING (batch_id) WHERE feed = 'flow' AND area_rank = 1
),
current_price AS (SELECT * FROM latest_price WHERE price IS NOT NULL)
