WITH ${after_processing},
states AS (
    SELECT batch_id, (area.value ->> '$') AS area_code,
           first(if(json_type(entry.value, '$.state') = 'VARCHAR', entry.value ->> '$.state', NULL)
                 ORDER BY entry.key::INT) AS area_state
    FROM accepted JOIN new_ids USING (request_id),
         json_each(CASE WHEN json_type(body, '$.areaStates') = 'ARRAY' THEN body -> '$.areaStates' END) entry,
         json_each(CASE WHEN json_type(entry.value, '$.areas') = 'ARRAY' THEN entry.value -> '$.areas' END) area
    WHERE area.type = 'VARCHAR'
    GROUP BY ALL
),
cells(feed, batch_id, area_code, measure) AS (
    SELECT 'price', batch_id, area_code, price FROM da_price_hourly
    UNION ALL SELECT 'index', batch_id, area_code, price_index FROM da_idx_price_hourly
    UNION ALL SELECT 'volume', batch_id, area_code, buy_mwh FROM da_vol_hourly
)
SELECT feed, market, delivery_date, area_code, area_state, count(DISTINCT batch_id) AS batches,
       count(*) AS period_rows, sum(measure) AS measure_sum
FROM cells JOIN da_batch USING (feed, batch_id) LEFT JOIN states USING (batch_id, area_code)
GROUP BY ALL
