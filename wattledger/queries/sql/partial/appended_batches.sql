-- core_append without its batch ids.
WITH ${parsed_bodies}
SELECT request_id, feed, market, delivery_date, strlen(content) AS raw_bytes, row_count::BIGINT AS stored_rows
FROM accepted
