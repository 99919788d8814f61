WITH ${status},
${digests}
SELECT * FROM digests
UNION ALL
SELECT market, request_date, 'success', 0, '[SUCCESS] API successfully run for ' || request_date,
       'No API call issues detected.'
FROM day_status s
WHERE market IS NOT NULL AND NOT EXISTS (FROM digests d WHERE d.market = s.market AND run_date = request_date)
