WITH {{clean}}, {{weekly}},
l AS (SELECT max(ds) AS last_ds FROM weekly),
k AS (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS fold)
SELECT fold, CAST(last_ds - 7 * (13 + (4 - fold) * 13) - 7 * 155 AS DATE) AS train_start,
  CAST(last_ds - 7 * (13 + (4 - fold) * 13) AS DATE) AS cutoff,
  CAST(last_ds - 7 * (13 + (4 - fold) * 13) + 7 AS DATE) AS test_start,
  CAST(last_ds - 7 * (13 + (4 - fold) * 13) + 91 AS DATE) AS test_end
FROM l, k
