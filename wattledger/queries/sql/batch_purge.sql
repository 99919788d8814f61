WITH ${rivals},
marked AS (
    SELECT *, ifnull(market IS NOT NULL AND delivery_date < DATE '2025-10-20'
                     AND batch_id < max(batch_id) OVER (PARTITION BY subject), false) AS goes
    FROM subjects
)
SELECT feed, market,
       count(*) FILTER (NOT goes) AS batches_kept, sum(if(goes, 0, stored_rows))::BIGINT AS rows_kept,
       count(*) FILTER (goes) AS batches_removed, sum(if(goes, stored_rows, 0))::BIGINT AS rows_removed
FROM marked
GROUP BY ALL
