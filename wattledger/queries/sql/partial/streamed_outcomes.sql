-- stream_ingest without its batch ids.
WITH ${parsed_bodies}
SELECT request_id, true AS success, NULL::VARCHAR AS note, delivery_date, row_count AS record_count, measure_sum
FROM accepted
UNION ALL BY NAME
SELECT request_id, false AS success, error AS note FROM judged WHERE is_pending AND error IS NOT NULL
