alerted AS (
    SELECT market, alert_date AS run_date, flatten(list(issues ORDER BY alert_id)) AS issues
    FROM api_daily_alerts WHERE market IS NOT NULL GROUP BY ALL
),
digests AS (
    SELECT market, run_date, if(len(issues) > 0, 'alert', 'silent') AS outcome, len(issues) AS issue_count,
           CASE WHEN len(issues) > 0 THEN '[ALERT] API Daily Issues for ' || run_date END AS subject,
           CASE WHEN len(issues) > 0 THEN
               'The following issues were logged on ' || run_date || ':' || chr(10) || chr(10)
               || array_to_string([n || '. ' || ifnull(issue, 'None') FOR issue, n IN issues], chr(10))
           END AS body
    FROM alerted
)
