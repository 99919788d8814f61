WITH ${parsed_bodies}
SELECT request_id, parser_fn, feed_error IS NULL AS success, feed_error AS note,
       CASE WHEN success THEN row_count END AS record_count,
       success AND (market IS NULL OR delivery_date >= DATE '2025-11-04' OR request_id = last_id) AS kept,
       if(kept, row_count, 0)::BIGINT AS stored_rows,
       CASE WHEN kept THEN measure_sum END AS measure_sum
FROM (
    SELECT *, max(request_id) FILTER (feed_error IS NULL) OVER (
        PARTITION BY feed, market, delivery_date, CASE WHEN feed IN ('capacity', 'flow') THEN delivery_area END
    ) AS last_id
    FROM judged WHERE is_pending
)
