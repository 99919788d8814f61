WITH ${parsed_bodies}
SELECT request_id, market, delivery_date, updated_at, currency, exchange_rate, version
FROM accepted
WHERE feed = 'price'
