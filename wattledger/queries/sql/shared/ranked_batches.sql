-- Batches that belong to a day. Rank 1 is the last load of the day, or of the day and reporting area.
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY feed, market, delivery_date ORDER BY batch_id DESC) AS day_rank,
           row_number() OVER (
               PARTITION BY feed, market, delivery_date, delivery_area ORDER BY batch_id DESC
           ) AS area_rank
    FROM da_batch
    WHERE market IS NOT NULL AND delivery_date IS NOT NULL
)
