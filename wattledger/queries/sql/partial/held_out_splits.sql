-- congestion_forecast without its probabilities.
WITH ${split_series},
${held_out}
SELECT market, delivery_date, delivery_start, actual AS is_split FROM held_out
