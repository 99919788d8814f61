WITH ${latest_rows},
blocks(block_name, opens, closes) AS (
    VALUES ('Base', 0, 24), ('Overnight', 0, 8), ('Extended peak', 8, 24), ('Peak', 8, 20),
           ('Block 3+4', 8, 16), ('Block 5', 16, 20), ('Block 6', 20, 24)
)
SELECT market, delivery_date, area_code, block_name, count(*) AS periods, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM current_price JOIN blocks ON hour(timezone('Europe/Oslo', delivery_start)) BETWEEN opens AND closes - 1
GROUP BY ALL
