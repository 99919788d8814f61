WITH ${parsed_bodies},
blocks AS (
    SELECT request_id, b.key::INT + 1 AS block_no, (b.value ->> 'blockName') AS block_name,
           TRY_CAST(b.value ->> 'deliveryStart' AS TIMESTAMPTZ) AS opens,
           TRY_CAST(b.value ->> 'deliveryEnd' AS TIMESTAMPTZ) AS closes,
           (b.value -> 'averagePricePerArea') AS areas
    FROM (SELECT request_id, (body -> 'blockPriceAggregates') AS listed FROM accepted WHERE feed = 'price'),
         json_each(CASE WHEN json_type(listed) = 'ARRAY' THEN listed END) b
),
claims AS (
    SELECT blocks.*, a.key AS area_code,
           [TRY_CAST(json_extract(a.value, '$.' || name)::VARCHAR AS DOUBLE) FOR name IN ['average', 'min', 'max']]
               AS published
    FROM blocks, json_each(CASE WHEN json_type(areas) = 'OBJECT' THEN areas END) a
)
SELECT c.request_id, block_no, area_code, block_name, count(price) AS periods,
       published[1] AS published_average, avg(price) AS computed_average
FROM claims c
LEFT JOIN (SELECT *, numbers[1] AS price FROM entries) e
    ON e.request_id = c.request_id AND area = area_code AND delivery_start >= opens AND delivery_start < closes
GROUP BY c.request_id, block_no, area_code, block_name, published
HAVING (abs(published[1] - avg(price)) <= 0.0101 AND abs(published[2] - min(price)) <= 0.0101
        AND abs(published[3] - max(price)) <= 0.0101) IS NOT TRUE
