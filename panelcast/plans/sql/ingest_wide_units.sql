WITH long AS (
  SELECT id, d, v FROM daily_units_wide UNPIVOT INCLUDE NULLS (v FOR d IN (COLUMNS('^d_[0-9]+$')))
)
SELECT l.id AS unique_id, c.date AS ds, CAST(l.v AS DOUBLE) AS y
FROM long l JOIN calendar_days c ON c.d = l.d
