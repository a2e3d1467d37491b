WITH fq_input AS (SELECT ds FROM demand_daily), {{frequency}},
a AS (
  SELECT count(*) AS n_rows, count(DISTINCT unique_id) AS n_series, min(ds) AS min_ds, max(ds) AS max_ds,
    count(*) FILTER (WHERE y = 0) AS zeros, count(*) FILTER (WHERE y IS NULL) AS missing_y
  FROM demand_daily
), k AS (SELECT count(*) AS keys FROM (SELECT DISTINCT unique_id, ds FROM demand_daily))
SELECT n_rows, 5 AS n_columns, n_series, min_ds, max_ds,
  CAST(floor(datediff('day', min_ds, max_ds) / 7) + 1 AS BIGINT) AS n_weeks, CAST(step_days AS INTEGER) AS step_days,
  100.0 * zeros / n_rows AS zero_pct, missing_y, n_rows - keys AS duplicate_keys
FROM a, k, fq
