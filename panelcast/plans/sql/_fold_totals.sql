ft AS (
  SELECT unique_id, model, cutoff, sum(y_pred) AS F, sum(y) AS A, sum(y_pred) - sum(y) AS e,
    abs(sum(y_pred) - sum(y)) AS ae
  FROM rows_r GROUP BY 1, 2, 3
),
ft_r AS (
  SELECT *, CASE WHEN A <> 0 THEN ae / A END AS r,
    max(CASE WHEN model = 'SN52' AND A <> 0 THEN ae / A END) OVER (PARTITION BY unique_id, cutoff) AS ar
  FROM ft
)
