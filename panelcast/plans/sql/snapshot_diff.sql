WITH {{clean}}, {{weekly}},
b AS (SELECT count(*) AS n FROM demand_daily),
w AS (SELECT count(*) AS n, count(*) FILTER (WHERE y IS NULL) AS missing FROM weekly)
SELECT b.n AS rows_before, w.n AS rows_after,
  CASE WHEN b.n = 0 THEN 0.0 ELSE round_even(100.0 * (w.n - b.n) / b.n, 0) END AS rows_change_pct,
  w.missing AS missing_after, true AS frequency_changed
FROM b, w
