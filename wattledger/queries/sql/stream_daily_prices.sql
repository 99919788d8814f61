WITH ${parsed_bodies},
winners AS (
    FROM accepted
    WHERE feed = 'price' AND market IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, delivery_date ORDER BY created DESC NULLS LAST, request_id DESC) = 1
)
SELECT market, delivery_date, area AS area_code, request_id, count(*) AS periods, avg(numbers[1]) AS avg_price,
       min(numbers[1]) AS min_price, max(numbers[1]) AS max_price
FROM winners JOIN entries USING (request_id)
GROUP BY ALL
