WITH ${issues}
SELECT request_id, endpoint_id, request_date, issue FROM judged_requests WHERE complaint IS NOT NULL
