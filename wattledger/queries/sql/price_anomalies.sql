WITH ${latest_rows},
hours AS (SELECT *, hour(timezone('Europe/Oslo', delivery_start)) AS hour FROM current_price),
centred AS (
    SELECT *, median(price::DECIMAL(38, 8)) OVER (PARTITION BY market, area_code, hour) AS middle FROM hours
),
spread AS (
    SELECT *, median(abs(price - middle)) OVER alike AS spread, count(*) OVER alike AS prices
    FROM centred WINDOW alike AS (PARTITION BY market, area_code, hour)
)
SELECT market, delivery_date, area_code, delivery_start, price, middle::DOUBLE AS median_price,
       0.6745::DOUBLE * (price - middle)::DOUBLE / nullif(spread, 0)::DOUBLE AS score
FROM spread
WHERE prices >= 14 AND abs(score) > 3.5
