WITH ${latest_rows},
valued AS (
    SELECT market, delivery_area, connection_area, date_trunc('month', delivery_date)::DATE AS month_start,
           (flow_import - flow_export)::DOUBLE * (epoch_us(delivery_end) - epoch_us(delivery_start)) / 3.6e9 AS energy,
           energy * (near.price - far.price) AS worth
    FROM latest_flow
    JOIN (SELECT *, area_code AS delivery_area FROM current_price) near
        USING (market, delivery_date, delivery_start, delivery_end, delivery_area)
    JOIN (SELECT *, area_code AS connection_area FROM current_price) far
        USING (market, delivery_date, delivery_start, delivery_end, connection_area)
    WHERE delivery_end > delivery_start AND energy IS NOT NULL
)
SELECT * EXCLUDE (energy, worth), count(*) AS periods, sum(energy) AS net_import_mwh, sum(worth) AS rent,
       count(*) FILTER (worth < 0) AS adverse_periods
FROM valued
GROUP BY ALL
