WITH ${latest_rows},
means AS (SELECT market, delivery_date, area_code, currency, avg(price) AS avg_price FROM current_price GROUP BY ALL)
SELECT m.*, if(m.currency = 'EUR', 1, q.exchange_rate)::DECIMAL(18, 6) AS rate,
       if(m.currency = 'EUR', m.delivery_date, q.delivery_date) AS rate_date, avg_price / rate AS avg_price_eur
FROM means m
LEFT JOIN LATERAL (
    SELECT exchange_rate, b.delivery_date
    FROM da_batch b
    WHERE feed = 'price' AND b.market = m.market AND b.currency = m.currency AND exchange_rate > 0
      AND b.delivery_date <= m.delivery_date
    ORDER BY b.delivery_date DESC, batch_id DESC
    LIMIT 1
) q ON true
