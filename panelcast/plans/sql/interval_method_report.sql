WITH {{rows}}, {{conformal}},
sd AS (SELECT model, 1.2815515655446004 * stddev_pop(y - y_pred) AS half FROM rows_r GROUP BY 1),
d AS (SELECT DISTINCT unique_id, cutoff, ds, model, y, y_pred FROM backtest_forecasts),
lo AS (SELECT unique_id, cutoff, ds, left(model, length(model) - 6) AS m, y, y_pred FROM d WHERE model LIKE '%-lo-80'),
hi AS (SELECT unique_id, cutoff, ds, left(model, length(model) - 6) AS m, y, y_pred FROM d WHERE model LIKE '%-hi-80'),
b AS (
  SELECT model, 'normal' AS method, y, y_pred - half AS lower, y_pred + half AS upper FROM rows_r JOIN sd USING (model)
  UNION ALL SELECT model, 'conformal', y, lower, upper FROM conf
  UNION ALL SELECT m, 'stored', coalesce(lo.y, hi.y), lo.y_pred, hi.y_pred FROM lo JOIN hi USING (unique_id, cutoff, ds, m)
),
w AS (
  SELECT model, method, upper - lower AS width, lower <= y + 1e-9 AND y <= upper + 1e-9 AS hit,
    least(abs(y - lower), abs(y - upper)) AS miss
  FROM b WHERE y IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL
),
s AS (SELECT *, CASE WHEN hit THEN width ELSE width + 10 * miss END AS score FROM w)
SELECT model, method, count(*) AS n, round(avg(hit::INT), 6) AS coverage, round(avg(width), 6) AS mean_width,
  round(median(width), 6) AS median_width, round(min(width), 6) AS min_width, round(max(width), 6) AS max_width,
  round(stddev_pop(width), 6) AS sd_width, round(avg(score), 6) AS winkler_mean, round(median(score), 6) AS winkler_median,
  round(stddev_pop(score), 6) AS winkler_sd,
  CASE WHEN abs(avg(hit::INT) - 0.8) < 0.05 AND avg(width) < 50 THEN 'deploy'
       WHEN abs(avg(hit::INT) - 0.8) < 0.05 THEN 'deploy_with_warning'
       WHEN avg(hit::INT) < 0.8 THEN 'recalibrate_narrow' ELSE 'recalibrate_wide' END AS decision
FROM s GROUP BY 1, 2
