WITH d AS (SELECT DISTINCT ds FROM demand_daily WHERE ds IS NOT NULL),
s AS (SELECT datediff('day', lag(ds) OVER (ORDER BY ds), ds) AS step FROM d),
c AS (SELECT step, count(*) AS n FROM s WHERE step IS NOT NULL GROUP BY 1),
b AS (SELECT (SELECT step FROM c ORDER BY n DESC, step LIMIT 1) AS step_days)
SELECT CAST(step_days AS INTEGER) AS step_days,
  CASE WHEN step_days IS NULL THEN NULL WHEN step_days = 1 THEN 'daily' WHEN step_days = 7 THEN 'weekly'
       WHEN step_days = 14 THEN 'biweekly' WHEN step_days = 28 THEN 'four-weekly'
       WHEN step_days IN (30, 31) THEN 'monthly' ELSE CAST(step_days AS VARCHAR) || ' days' END AS label
FROM b
