WITH RECURSIVE offers AS (FROM da_capacity_hourly JOIN da_batch USING (batch_id) WHERE feed = 'capacity'),
edges AS (
    SELECT origin, target, max(capacity) AS capacity
    FROM (SELECT import_connection_area, delivery_area, import_value FROM offers
          UNION ALL
          SELECT delivery_area, export_connection_area, export_value FROM offers) e(origin, target, capacity)
    WHERE capacity > 0 AND origin IS NOT NULL AND target <> 'UK'
    GROUP BY ALL
),
widths(area_code, width) AS (
    SELECT target, capacity FROM edges WHERE origin = 'UK'
    UNION
    SELECT target, least(width, capacity) FROM widths JOIN edges ON origin = area_code
),
walks(area_code, hops) AS (
    SELECT target, 1 FROM edges WHERE origin = 'UK'
    UNION
    SELECT target, hops + 1 FROM walks JOIN edges ON origin = area_code
    WHERE hops < (SELECT count(DISTINCT target) FROM edges)
)
SELECT *
FROM (SELECT area_code, max(width) AS path_capacity FROM widths GROUP BY ALL)
JOIN (SELECT area_code, min(hops) AS hops FROM walks GROUP BY ALL) USING (area_code)
