WITH d AS (SELECT DISTINCT ds FROM backtest_forecasts),
w AS (
  SELECT d.ds, sum(c.snap_CA) AS ca, sum(c.snap_TX) AS tx, sum(c.snap_WI) AS wi
  FROM d LEFT JOIN calendar_days c ON c.date BETWEEN d.ds AND d.ds + 6 GROUP BY d.ds
)
SELECT b.unique_id, b.cutoff, b.ds, b.model, b.y, b.y_pred,
  CAST(CASE split_part(b.unique_id, '_', 4) WHEN 'CA' THEN w.ca WHEN 'WI' THEN w.wi ELSE w.tx END AS INTEGER) AS snap_days,
  CASE split_part(b.unique_id, '_', 4) WHEN 'CA' THEN w.ca WHEN 'WI' THEN w.wi ELSE w.tx END > 0 AS snap_ind
FROM backtest_forecasts b LEFT JOIN w ON w.ds = b.ds
