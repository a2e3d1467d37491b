WITH {{clean}}, {{weekly}}, {{filled}}, {{abc}}, {{rows}},
e AS (
  SELECT r.model, split_part(r.unique_id, '_', 1) AS cat_id, CAST(datediff('day', r.cutoff, r.ds) / 7 AS INTEGER) AS h,
    r.y_pred - r.y AS e
  FROM rows_r r JOIN abc a USING (unique_id) WHERE a.abc_class = 'A'
),
g AS (
  SELECT model, cat_id, h, avg(e) AS mean, stddev_samp(e) AS sd,
    CASE WHEN count(*) >= 4 AND var_pop(e) > 0 THEN kurtosis(e) END AS kurt
  FROM e GROUP BY 1, 2, 3
)
SELECT model, cat_id, h, 'mean' AS stat, mean AS value FROM g
UNION ALL SELECT model, cat_id, h, 'sd', sd FROM g
UNION ALL SELECT model, cat_id, h, 'kurtosis', kurt FROM g
