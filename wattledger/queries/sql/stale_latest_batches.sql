WITH ${rivals}
SELECT batch_id, feed, market, delivery_date,
       ifnull(max(version) OVER same > version, false) AS lower_version,
       ifnull(max(updated_at) OVER same > updated_at, false) AS older_update,
       max(stored_rows) OVER same > stored_rows AS fewer_rows,
       first(batch_id) OVER (same ORDER BY stored_rows DESC, batch_id DESC) AS fullest_batch_id
FROM subjects
WHERE market IS NOT NULL AND delivery_date IS NOT NULL
WINDOW same AS (PARTITION BY subject)
QUALIFY batch_id = max(batch_id) OVER same AND (lower_version OR older_update OR fewer_rows)
