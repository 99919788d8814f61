WITH ${parsed_bodies}
SELECT request_id, market, delivery_date, updated_at, delivery_area, unit, status, version,
       total_import, total_export, total_net_pos
FROM accepted
WHERE feed = 'flow'
