WITH ${parsed_bodies},
${sized_batches}
SELECT feed, market, count(*) AS batches, sum(stored_rows)::BIGINT AS period_rows,
       min(delivery_date) AS min_date, max(delivery_date) AS max_date
FROM (SELECT feed, market, delivery_date, stored_rows FROM sized WHERE feed <> 'flow'
      UNION ALL
      SELECT feed, market, delivery_date, row_count FROM accepted WHERE feed = 'flow')
GROUP BY ALL
