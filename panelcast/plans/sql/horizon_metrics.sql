WITH {{rows}},
t AS (SELECT model, datediff('day', cutoff, ds) AS d, y_pred - y AS e, y FROM rows_r),
l AS (
  SELECT model, CASE WHEN d % 7 = 0 THEN CAST(d // 7 AS VARCHAR) ELSE CAST(d / 7.0 AS VARCHAR) END AS h, e, y FROM t
  UNION ALL SELECT model, 'short', e, y FROM t WHERE d / 7.0 BETWEEN 1 AND 5
  UNION ALL SELECT model, 'long', e, y FROM t WHERE d / 7.0 BETWEEN 6 AND 13
)
SELECT model, h, CASE WHEN sum(y) <> 0 THEN sum(abs(e)) / sum(y) END AS wmape,
  CASE WHEN sum(y) <> 0 THEN sum(e) / sum(y) END AS bias
FROM l GROUP BY 1, 2
