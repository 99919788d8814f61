WITH ${sized_batches},
stored AS (
    SELECT if(delivery_date IS NULL, 'undated', 'imported') AS status, feed, market, delivery_date, 1 AS batches,
           stored_rows, measure_sum
    FROM sized
    UNION ALL
    SELECT 'orphan', feed, NULL, NULL, 0, 1, measure FROM period_measures ANTI JOIN da_batch USING (feed, batch_id)
)
SELECT status, feed, market, delivery_date, sum(batches)::BIGINT AS batches, sum(stored_rows)::BIGINT AS period_rows,
       sum(measure_sum) AS measure_sum
FROM stored GROUP BY ALL
