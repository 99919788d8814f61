${latest_rows},
series AS (
    SELECT market, delivery_date, '' AS area_code, delivery_start, a.price <> b.price AS value
    FROM current_price a JOIN current_price b USING (market, delivery_date, delivery_start)
    WHERE a.area_code = 'UK' AND b.area_code = 'NO2'
)
