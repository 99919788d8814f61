WITH ${ranked_batches}
SELECT market, delivery_date, feed, batch_id FROM ranked WHERE day_rank = 1
