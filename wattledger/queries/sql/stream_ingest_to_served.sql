WITH ${parsed_bodies},
new_ids AS (
    SELECT request_id,
           (SELECT ifnull(max(batch_id), 0) FROM da_batch) + 1000000 + row_number() OVER (
               ORDER BY (created >= '2025-11-02 00:00:00+00') IS TRUE, (created >= '2025-11-02 12:00:00+00') IS TRUE,
                        request_id
           ) AS batch_id
    FROM accepted
),
${with_new_batches},
${views}
SELECT ${view_columns}
FROM combined_view
