SELECT delivery_area, count(*) AS batch_count, min(delivery_date) AS min_date, max(delivery_date) AS max_date
FROM da_batch
WHERE feed = 'flow'
GROUP BY ALL
