WITH ${parsed_bodies}
SELECT request_id, market, delivery_date, updated_at, data_source, unit, version
FROM accepted
WHERE feed = 'volume'
