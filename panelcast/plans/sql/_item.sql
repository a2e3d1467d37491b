item_ft AS (
  SELECT regexp_replace(unique_id, '_[^_]*_[^_]*$', '') AS item_id, model, cutoff, sum(y_pred) - sum(y) AS e, sum(y) AS A
  FROM rows_r GROUP BY 1, 2, 3
),
item_m AS (
  SELECT item_id, model, CASE WHEN sum(A) <> 0 THEN sum(abs(e)) / sum(A) END AS wmape,
    CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias
  FROM item_ft GROUP BY 1, 2
)
