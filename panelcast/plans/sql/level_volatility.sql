WITH {{clean}}, {{weekly}}, {{filled}}, {{series}}, {{blocks13}},
s AS (
  SELECT unique_id, count(*) AS k, covar_pop(bm, bs) AS cv, stddev_pop(bm) AS sm, stddev_pop(bs) AS ss FROM b13 GROUP BY 1
),
r AS (
  SELECT i.unique_id,
    CASE WHEN coalesce(k, 0) < 4 THEN NULL WHEN sm = 0 OR ss = 0 THEN 0.0 ELSE cv / (sm * ss) END AS level_var_corr,
    coalesce(k, 0) >= 4 AS enough
  FROM (SELECT DISTINCT unique_id FROM filled) i LEFT JOIN s USING (unique_id)
)
SELECT unique_id, level_var_corr, CASE WHEN enough THEN coalesce(level_var_corr > 0.5, false) END AS is_heteroscedastic FROM r
