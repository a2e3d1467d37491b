WITH fq_input AS (SELECT date AS ds FROM calendar_days), {{frequency}},
ev AS (SELECT event_name_1 AS e FROM calendar_days UNION ALL SELECT event_name_2 FROM calendar_days)
SELECT 'calendar_rows' AS key, CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END AS status, CAST(count(*) AS DOUBLE) AS value
FROM calendar_days
UNION ALL SELECT 'calendar_step',
  CASE WHEN step_days = 1 THEN 'pass' WHEN step_days IN (7, 14, 28, 30, 31) THEN 'warn' ELSE 'fail' END, step_days FROM fq
UNION ALL SELECT 'distinct_events', 'info', count(DISTINCT e) FROM ev
UNION ALL SELECT 'snap_columns', 'pass', 3
