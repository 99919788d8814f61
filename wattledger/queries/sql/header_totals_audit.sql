WITH parts(feed, batch_id, measure, value) AS (
    SELECT 'capacity', batch_id, unnest(['import', 'export']), unnest([import_value, export_value])
    FROM da_capacity_hourly
    UNION ALL
    SELECT 'flow', batch_id, unnest(['import', 'export', 'net']), unnest([flow_import, flow_export, net_pos])
    FROM da_flow_hourly
),
totals AS (
    SELECT *, unnest(['import', 'export', 'net']) AS measure,
           unnest([total_import, total_export, CASE WHEN feed = 'flow' THEN total_net_pos END]) AS header_total
    FROM da_batch WHERE feed IN ('capacity', 'flow')
)
SELECT batch_id, measure, feed, market, delivery_date, header_total, ifnull(sum(value), 0) AS period_sum
FROM totals LEFT JOIN parts USING (feed, batch_id, measure)
GROUP BY ALL
HAVING abs(header_total - period_sum) > 0.05
