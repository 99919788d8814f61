WITH ${ranked_batches},
pairs AS (
    SELECT n.batch_id, o.batch_id AS previous_batch_id, market, delivery_date
    FROM ranked n JOIN ranked o USING (feed, market, delivery_date)
    WHERE feed = 'price' AND o.day_rank = n.day_rank + 1
),
newer AS (
    SELECT b.*, delivery_start, area_code, price AS new_price, true AS in_new
    FROM pairs b JOIN da_price_hourly p ON p.batch_id = b.batch_id
),
older AS (
    SELECT b.*, delivery_start, area_code, price AS old_price, true AS in_old
    FROM pairs b JOIN da_price_hourly p ON p.batch_id = b.previous_batch_id
)
SELECT batch_id, delivery_start, area_code, previous_batch_id, market, delivery_date,
       CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_price, new_price
FROM newer NATURAL FULL JOIN older
WHERE change_kind <> 'changed' OR old_price IS DISTINCT FROM new_price
