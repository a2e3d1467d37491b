WITH {{rows}},
f AS (SELECT split_part(unique_id, '_', 1) AS segment, model, cutoff, sum(y_pred) - sum(y) AS e, sum(y) AS A
      FROM rows_r GROUP BY 1, 2, 3)
SELECT segment, model, CASE WHEN sum(A) <> 0 THEN sum(abs(e)) / sum(A) END AS wmape,
  CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias
FROM f GROUP BY 1, 2
