WITH k AS (SELECT unique_id, ds, count(*) AS c FROM demand_daily WHERE ds IS NOT NULL GROUP BY 1, 2),
s AS (SELECT unique_id, count(*) AS dates, sum(c) AS rows_, max(ds) AS last_ds FROM k GROUP BY 1),
a AS (SELECT sum(rows_) - sum(dates) AS surplus, min(dates) AS lo, max(dates) AS hi, count(DISTINCT last_ds) AS ends FROM s)
SELECT 'surplus_keys' AS key, CASE WHEN surplus > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(surplus AS DOUBLE) AS value FROM a
UNION ALL SELECT 'shortest_series', 'info', lo FROM a
UNION ALL SELECT 'longest_series', 'info', hi FROM a
UNION ALL SELECT 'end_dates', CASE WHEN ends > 1 THEN 'warn' ELSE 'pass' END, ends FROM a
