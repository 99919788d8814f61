WITH ${latest_rows},
pairs AS (
    SELECT market, delivery_date, a.delivery_area AS area_a, b.delivery_area AS area_b,
           greatest(abs(a.flow_import - b.flow_export), abs(a.flow_export - b.flow_import)) AS gap
    FROM latest_flow a JOIN latest_flow b USING (market, delivery_date, delivery_start)
    WHERE a.connection_area = b.delivery_area AND b.connection_area = a.delivery_area
      AND a.delivery_area < b.delivery_area
      AND a.flow_import + a.flow_export + b.flow_import + b.flow_export IS NOT NULL
)
SELECT market, delivery_date, area_a, area_b, count(*) AS periods, count(*) FILTER (gap > 0) AS mismatches,
       max(gap)::DECIMAL(38, 6) AS max_gap
FROM pairs
GROUP BY ALL
