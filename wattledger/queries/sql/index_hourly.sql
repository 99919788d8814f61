WITH ${parsed_bodies}
SELECT request_id, delivery_start, delivery_end, area AS area_code, numbers[1] AS price_index
FROM accepted_entries
WHERE feed = 'index'
