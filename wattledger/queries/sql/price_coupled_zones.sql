WITH RECURSIVE ${latest_rows},
reported AS (
    SELECT market, delivery_area, connection_area
    FROM da_batch JOIN da_flow_hourly USING (batch_id)
    WHERE feed = 'flow' AND delivery_area <> connection_area
),
links(market, area_code, neighbour) AS (
    FROM reported UNION SELECT market, connection_area, delivery_area FROM reported
),
reach(market, delivery_date, delivery_start, price, origin, area_code) AS (
    SELECT market, delivery_date, delivery_start, price, area_code, area_code
    FROM current_price SEMI JOIN links USING (market, area_code)
    UNION
    SELECT market, delivery_date, delivery_start, price, origin, neighbour
    FROM reach
    JOIN links USING (market, area_code)
    JOIN (SELECT * RENAME (area_code AS neighbour) FROM current_price)
        USING (market, delivery_date, delivery_start, price, neighbour)
)
SELECT market, delivery_date, delivery_start, origin AS area_code, min(reach.area_code) AS zone_code,
       count(*)::INT AS zone_size
FROM reach
GROUP BY market, delivery_date, delivery_start, origin
