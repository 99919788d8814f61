(WITH run_days(run_date) AS (VALUES (DATE '2025-11-01')),
${scheduled_day})
UNION ALL
(WITH run_days(run_date) AS (VALUES (DATE '2025-11-01'), (DATE '2025-11-02')),
${scheduled_day})
