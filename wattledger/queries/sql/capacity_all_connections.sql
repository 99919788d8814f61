WITH ${parsed_bodies}
SELECT request_id, period_no, area AS import_connection_area, export_area AS export_connection_area, market,
       delivery_area, delivery_date, delivery_start, delivery_end,
       numbers[1] AS import_value, numbers[2] AS export_value
FROM judged JOIN entries USING (request_id, feed)
WHERE feed = 'capacity' AND is_pending AND ifnull(error, 'duplicate_key') = 'duplicate_key'
