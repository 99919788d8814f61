-- The constant guess that congestion_forecast has to beat.
WITH ${split_series}
SELECT avg(value::INT) AS share FROM series WHERE delivery_date < DATE '2025-10-22'
