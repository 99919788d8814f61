${parsed_bodies},
-- The tables as a processing run leaves them. Any batch ids that rise with the request id will do.
new_ids AS (
    SELECT request_id,
           (SELECT ifnull(max(batch_id), 0) FROM da_batch) + 1000000
               + row_number() OVER (ORDER BY request_id) AS batch_id
    FROM accepted
),
${with_new_batches}
