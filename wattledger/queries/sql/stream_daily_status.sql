WITH ${status}
SELECT * EXCLUDE (problems),
       least(total_logged, total_processed, total_success, total_successful_inserts) >= 6 AS healthy
FROM day_status
