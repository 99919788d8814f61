-- volume_forecast without its forecasts.
WITH ${latest_rows},
series AS (SELECT *, buy_mwh AS value FROM latest_volume WHERE buy_mwh IS NOT NULL),
${held_out}
FROM held_out
