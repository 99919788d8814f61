WITH ${parsed_bodies}
SELECT request_id, market, delivery_date, updated_at, delivery_area, unit, total_import, total_export
FROM accepted
WHERE feed = 'capacity'
