WITH {{rows}},
t AS (
  SELECT CASE WHEN datediff('day', cutoff, ds) / 7.0 BETWEEN 1 AND 4 THEN '1-4' END AS band, unique_id AS gv, * FROM rows_r
  UNION ALL
  SELECT CASE WHEN datediff('day', cutoff, ds) / 7.0 BETWEEN 5 AND 13 THEN '5-13' END,
    regexp_replace(unique_id, '_[^_]*_[^_]*$', ''), * FROM rows_r
),
f AS (SELECT band, gv, model, cutoff, sum(y_pred) - sum(y) AS e, sum(y) AS A FROM t WHERE band IS NOT NULL GROUP BY ALL),
m AS (
  SELECT band AS horizon_group, model, CASE WHEN sum(A) <> 0 THEN sum(abs(e)) / sum(A) END AS wmape,
    CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias
  FROM f GROUP BY 1, 2
)
SELECT model, horizon_group, wmape, bias,
  max(CASE WHEN model = 'SN52' THEN wmape END) OVER (PARTITION BY horizon_group) - wmape AS fva
FROM m
