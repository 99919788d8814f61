WITH ${digests}
SELECT * FROM digests
