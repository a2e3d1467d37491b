WITH {{clean}}, {{weekly}}, {{filled}}, {{calendar_weekly}}, {{prepared}},
fq_input AS (SELECT ds FROM prepared), {{frequency}},
s AS (SELECT unique_id, ds, datediff('day', lag(ds) OVER (PARTITION BY unique_id ORDER BY ds), ds) AS step FROM
      (SELECT DISTINCT unique_id, ds FROM prepared)),
g AS (SELECT count(*) FILTER (WHERE step > 7) AS gaps FROM s),
e AS (SELECT count(DISTINCT last_ds) AS ends, count(*) AS series FROM (SELECT unique_id, max(ds) AS last_ds FROM prepared GROUP BY 1)),
a AS (SELECT count(*) FILTER (WHERE y IS NULL) AS ny, count(*) AS n, count(DISTINCT ds) AS dates FROM prepared)
SELECT 'gaps' AS key, CASE WHEN gaps > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(gaps AS DOUBLE) AS value FROM g
UNION ALL SELECT 'missing_target', CASE WHEN ny > 0 THEN 'fail' ELSE 'pass' END, ny FROM a
UNION ALL SELECT 'frequency', CASE WHEN step_days = 7 THEN 'pass' ELSE 'fail' END, step_days FROM fq
UNION ALL SELECT 'end_dates', CASE WHEN ends > 1 THEN 'warn' ELSE 'pass' END, ends FROM e
UNION ALL SELECT 'complete_panel', CASE WHEN a.dates * e.series - a.n > 0 THEN 'warn' ELSE 'pass' END,
  a.dates * e.series - a.n FROM a, e
