WITH ${latest_rows}
SELECT area_code, currency,
       row_number() OVER (
           PARTITION BY area_code, currency ORDER BY price DESC, delivery_start, market, delivery_date
       )::INT AS place,
       market, delivery_date, delivery_start, price
FROM current_price
QUALIFY place <= 10
