WITH ${parsed_bodies}
SELECT request_id, period_no, area AS connection_area, market, delivery_area, delivery_date, delivery_start,
       delivery_end, numbers[1] AS flow_import, numbers[2] AS flow_export, numbers[3] AS net_pos
FROM judged JOIN entries USING (request_id, feed)
WHERE feed = 'flow' AND is_pending AND ifnull(error, 'duplicate_key') = 'duplicate_key'
