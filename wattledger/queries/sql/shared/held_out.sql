-- The values of a series from the first test day on that had one 24 hours earlier, on the previous delivery date.
held_out AS (
    SELECT market, t.delivery_date, area_code, t.delivery_start, t.value AS actual, y.value AS naive
    FROM series t JOIN series y USING (market, area_code)
    WHERE y.delivery_date = t.delivery_date - 1 AND y.delivery_start = t.delivery_start - INTERVAL 24 HOUR
      AND t.delivery_date >= DATE '2025-10-22'
)
