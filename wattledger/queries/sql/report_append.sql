WITH ${published}
SELECT * REPLACE (
    delivery_date::VARCHAR AS delivery_date,
    replace(strftime(timezone('UTC', delivery_start), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS delivery_start,
    replace(strftime(timezone('UTC', delivery_end), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS delivery_end
)
FROM published
