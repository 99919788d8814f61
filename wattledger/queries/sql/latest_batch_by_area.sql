WITH ${ranked_batches}
SELECT market, delivery_date, delivery_area, batch_id FROM ranked WHERE feed = 'flow' AND area_rank = 1
