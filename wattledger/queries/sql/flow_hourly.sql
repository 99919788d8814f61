WITH ${parsed_bodies}
SELECT request_id, delivery_start, delivery_end, area AS connection_area,
       numbers[1] AS flow_import, numbers[2] AS flow_export, numbers[3] AS net_pos
FROM accepted_entries
WHERE feed = 'flow'
