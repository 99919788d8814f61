WITH ${parsed_bodies}
SELECT request_id, l.note AS old_note, error IS NULL AS success, error AS note,
       CASE WHEN error IS NULL THEN j.delivery_date END AS delivery_date,
       CASE WHEN error IS NULL THEN row_count END AS record_count
FROM judged j JOIN api_request_log l USING (request_id)
WHERE NOT l.success AND status_code = 200
