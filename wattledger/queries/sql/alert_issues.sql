SELECT alert_id, issue_pos::INT AS issue_pos, market, alert_date,
       row_number() OVER (PARTITION BY market, alert_date ORDER BY alert_id, issue_pos)::INT AS issue_no, issue
FROM (SELECT *, unnest(issues) AS issue, generate_subscripts(issues, 1) AS issue_pos FROM api_daily_alerts)
