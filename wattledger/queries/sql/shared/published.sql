${views},
${status},
published AS (
    SELECT ${view_columns}
    FROM combined_view c
    WHERE EXISTS (FROM day_status s WHERE s.market = c.market AND request_date + 1 = c.delivery_date)
      AND NOT EXISTS (FROM api_daily_alerts a WHERE a.market = c.market AND alert_date + 1 = c.delivery_date)
)
