WITH old_report AS (WITH ${published} FROM published),
new_report AS (WITH ${after_processing}, ${published} FROM published),
both_reports AS (
    SELECT *, NULL::INT AS row_no FROM old_report
    UNION ALL
    SELECT *, row_number() OVER (PARTITION BY market, delivery_date ORDER BY delivery_start, delivery_end)::INT
    FROM new_report
)
SELECT market, delivery_date, delivery_start, delivery_end, measure,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN count(row_no) = 1 THEN 'added' ELSE 'removed' END AS row_change,
       max(row_no) AS row_no,
       max(value) FILTER (row_no IS NULL) AS old_value,
       max(value) FILTER (row_no IS NOT NULL) AS new_value
FROM both_reports UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('_gbp$|_mwh$')))
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
