WITH {{rows}}, {{item}},
s AS (SELECT unique_id, model, cutoff, sum(y_pred) - sum(y) AS e, sum(y) AS A FROM rows_r GROUP BY 1, 2, 3)
SELECT 'series' AS grain, unique_id AS value, model, CASE WHEN sum(A) <> 0 THEN sum(abs(e)) / sum(A) END AS wmape,
  CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias FROM s GROUP BY 1, 2, 3
UNION ALL SELECT 'item', item_id, model, wmape, bias FROM item_m
