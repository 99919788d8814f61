WITH ${parsed_bodies}
SELECT request_id, market, delivery_date, updated_at, currency, version
FROM accepted
WHERE feed = 'index'
