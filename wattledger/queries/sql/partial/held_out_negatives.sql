-- negative_price_risk without its probabilities.
WITH ${latest_rows},
series AS (SELECT *, price < 0 AS value FROM current_price),
${held_out}
SELECT market, delivery_date, area_code, delivery_start, actual AS is_negative FROM held_out
