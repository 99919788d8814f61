SELECT feed, market, delivery_date, flow_area, batch_id, version, updated_at, count(*) OVER same - 1 AS superseded
FROM (SELECT *, CASE WHEN feed = 'flow' THEN delivery_area END AS flow_area FROM da_batch)
WHERE market IS NOT NULL AND delivery_date IS NOT NULL
WINDOW same AS (PARTITION BY feed, market, delivery_date, flow_area)
QUALIFY batch_id = max(batch_id) OVER same
