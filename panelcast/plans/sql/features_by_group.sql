WITH {{clean}}, {{weekly}}, {{filled}}, {{series}}, {{intermittency}}, {{permutation}},
f AS (SELECT i.unique_id, zero_pct, cv2, adi, permutation_entropy FROM inter_cls i LEFT JOIN perm USING (unique_id)),
l AS (
  SELECT split_part(unique_id, '_', 1) AS cat_id, 'zero_pct' AS feature, zero_pct AS v FROM f
  UNION ALL SELECT split_part(unique_id, '_', 1), 'cv2', cv2 FROM f
  UNION ALL SELECT split_part(unique_id, '_', 1), 'adi', adi FROM f
  UNION ALL SELECT split_part(unique_id, '_', 1), 'permutation_entropy', permutation_entropy FROM f
)
SELECT cat_id, feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY cat_id, feature
