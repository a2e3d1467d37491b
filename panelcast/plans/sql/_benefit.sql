bd_dates AS (SELECT DISTINCT ds FROM rows_r),
bd_week AS (
  SELECT d.ds, sum(c.snap_CA) AS ca, sum(c.snap_TX) AS tx, sum(c.snap_WI) AS wi
  FROM bd_dates d LEFT JOIN calendar_days c ON c.date BETWEEN d.ds AND d.ds + 6 GROUP BY d.ds
),
rows_b AS (
  SELECT r.*, y_pred - y AS e,
    CAST(CASE split_part(r.unique_id, '_', 4) WHEN 'CA' THEN w.ca WHEN 'WI' THEN w.wi ELSE w.tx END AS INTEGER) AS snap_days
  FROM rows_r r LEFT JOIN bd_week w ON w.ds = r.ds
)
