WITH ${latest_rows},
reports AS (
    SELECT market, delivery_date, delivery_start, delivery_end, delivery_area AS area_code, connection_area AS other,
           flow_import::DECIMAL(38, 6) - flow_export AS inflow
    FROM latest_flow WHERE delivery_area <> connection_area AND inflow IS NOT NULL
),
inflows AS (
    SELECT market, delivery_date, delivery_start, delivery_end, area_code, sum(inflow) AS inflow
    FROM (
        FROM reports
        UNION ALL
        FROM (SELECT * REPLACE (other AS area_code, area_code AS other, -inflow AS inflow) FROM reports)
        ANTI JOIN reports USING (market, delivery_date, delivery_start, delivery_end, area_code, other)
    )
    GROUP BY ALL
),
-- In millionths of a megawatt times microseconds, so that nothing is rounded before the end.
summed AS (
    SELECT market, delivery_date, area_code, count(*) AS periods, max(abs(bought - inflow)) AS max_gap,
           sum((bought * 1000000)::HUGEINT * micros) AS bought, sum((inflow * 1000000)::HUGEINT * micros) AS imported
    FROM (
        SELECT *, buy_mwh::DECIMAL(38, 6) - sell_mwh AS bought,
               epoch_us(delivery_end) - epoch_us(delivery_start) AS micros
        FROM latest_volume NATURAL JOIN inflows
    )
    WHERE bought IS NOT NULL AND micros > 0
    GROUP BY market, delivery_date, area_code
)
SELECT market, delivery_date, area_code, periods,
       (sign(bought) * ((abs(bought) + 1800000000) // 3600000000))::DECIMAL(31, 0) * 0.000001 AS net_bought_mwh,
       (sign(imported) * ((abs(imported) + 1800000000) // 3600000000))::DECIMAL(31, 0) * 0.000001 AS net_import_mwh,
       max_gap
FROM summed
