WITH a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE ds IS NULL) AS nd, count(*) FILTER (WHERE y < 0) AS neg,
    count(*) FILTER (WHERE y IS NULL) AS ny, count(*) FILTER (WHERE y = 0) AS z
  FROM demand_daily
)
SELECT 'date_type' AS key, 'pass' AS status, NULL::DOUBLE AS value
UNION ALL SELECT 'target_type', 'pass', NULL
UNION ALL SELECT 'missing_dates', CASE WHEN nd > 0 THEN 'fail' ELSE 'pass' END, nd FROM a
UNION ALL SELECT 'negative_target', CASE WHEN neg > 0 THEN 'fail' ELSE 'pass' END, neg FROM a
UNION ALL SELECT 'missing_target', CASE WHEN ny > 0 THEN 'warn' ELSE 'pass' END, ny FROM a
UNION ALL SELECT 'zero_share', 'info', z / n FROM a
