WITH ${status}
SELECT * FROM day_status
