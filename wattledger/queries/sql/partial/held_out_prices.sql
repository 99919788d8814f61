-- price_forecast without its forecasts.
WITH ${latest_rows},
series AS (SELECT *, price AS value FROM current_price),
${held_out}
FROM held_out
