WITH ${latest_rows},
matched AS (
    SELECT market, delivery_date, delivery_area, connection_area,
           if(flow_import >= flow_export, flow_import, flow_export) AS used,
           if(flow_import >= flow_export, import_value, export_value) AS offered
    FROM latest_flow JOIN latest_capacity USING (market, delivery_date, delivery_area, delivery_start, delivery_end)
    WHERE connection_area = import_connection_area AND connection_area = export_connection_area
      AND flow_import + flow_export + import_value + export_value IS NOT NULL
)
SELECT * EXCLUDE (used, offered), count(*) AS periods,
       count(*) FILTER (offered > 0 AND used >= offered) AS full_periods,
       count(*) FILTER (used > offered) AS over_periods,
       count(*) FILTER (offered = 0) AS closed_periods,
       sum(used)::DOUBLE / nullif(sum(offered), 0)::DOUBLE AS utilisation
FROM matched
GROUP BY ALL
