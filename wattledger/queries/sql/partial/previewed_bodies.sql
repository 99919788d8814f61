-- The bodies that payload_preview shows.
WITH ${parsed_bodies}
SELECT request_id, content
FROM judged
WHERE is_pending AND feed = 'volume' AND ifnull(error, '') NOT IN ('invalid_json', 'bad_shape')
