WITH ${after_processing},
${sized_batches}
SELECT feed, market, delivery_date, count(*) AS batches, sum(stored_rows)::BIGINT AS period_rows,
       sum(measure_sum) AS measure_sum
FROM sized
GROUP BY ALL
