WITH ${parsed_bodies}
SELECT request_id, parser_fn, error, CASE WHEN error IS NULL THEN row_count END AS row_count
FROM judged
WHERE is_pending
