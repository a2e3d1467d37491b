WITH {{rows}},
f AS (SELECT split_part(unique_id, '_', 1) AS cat_id, model, cutoff, sum(y_pred) - sum(y) AS e, sum(y) AS A
      FROM rows_r GROUP BY 1, 2, 3),
j AS (
  SELECT cat_id, model,
    CASE WHEN count(*) FILTER (WHERE A = 0 AND e <> 0) > 0 THEN NULL
         ELSE stddev_samp(abs(e) / A) FILTER (WHERE A <> 0) END AS jitter
  FROM f GROUP BY 1, 2
)
SELECT cat_id, model, jitter,
  (max(CASE WHEN model = 'SN52' THEN jitter END) OVER (PARTITION BY cat_id) - jitter) * 100 AS gain
FROM j
