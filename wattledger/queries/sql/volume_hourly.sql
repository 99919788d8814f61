WITH ${parsed_bodies}
SELECT request_id, delivery_start, delivery_end, area AS area_code, numbers[1] AS buy_mwh, numbers[2] AS sell_mwh
FROM accepted_entries
WHERE feed = 'volume'
