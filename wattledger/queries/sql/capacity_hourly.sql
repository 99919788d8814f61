WITH ${parsed_bodies}
SELECT request_id, delivery_start, delivery_end, area AS import_connection_area, numbers[1] AS import_value,
       export_area AS export_connection_area, numbers[2] AS export_value
FROM accepted_entries
WHERE feed = 'capacity'
