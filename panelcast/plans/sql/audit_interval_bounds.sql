WITH d AS (SELECT DISTINCT unique_id, cutoff, ds, model, y, y_pred FROM backtest_forecasts),
lo AS (SELECT unique_id, cutoff, ds, left(model, length(model) - 6) AS m, y, y_pred AS lower FROM d WHERE model LIKE '%-lo-80'),
hi AS (SELECT unique_id, cutoff, ds, left(model, length(model) - 6) AS m, y, y_pred AS upper FROM d WHERE model LIKE '%-hi-80'),
p AS (
  SELECT lo.m AS model, coalesce(lo.y, hi.y) AS y, lower, upper
  FROM lo JOIN hi USING (unique_id, cutoff, ds, m)
),
q AS (SELECT * FROM p WHERE y IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL),
a AS (
  SELECT model, count(*) AS n, avg(CASE WHEN lower <= y AND y <= upper THEN 1.0 ELSE 0.0 END) AS coverage,
    avg(upper - lower) AS mean_width,
    avg(upper - lower + 10 * CASE WHEN y < lower THEN lower - y WHEN y > upper THEN y - upper ELSE 0 END) AS winkler
  FROM q GROUP BY 1
)
SELECT model, n, coverage, mean_width, winkler,
  CASE WHEN abs(coverage - 0.8) < 0.05 AND mean_width < 50 THEN 'deploy'
       WHEN abs(coverage - 0.8) < 0.05 THEN 'deploy_with_warning'
       WHEN coverage < 0.8 THEN 'recalibrate_narrow' ELSE 'recalibrate_wide' END AS decision
FROM a
