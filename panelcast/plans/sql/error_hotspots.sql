WITH {{clean}}, {{weekly}}, {{filled}}, {{abc}}, {{series}}, {{intermittency}}, {{rows}}, {{fold_totals}},
s AS (
  SELECT model, split_part(unique_id, '_', 1) AS cat_id, abc_class, demand_class, count(DISTINCT unique_id) AS n_series,
    sum(ae) AS abs_error, sum(A) AS volume
  FROM ft LEFT JOIN abc USING (unique_id) LEFT JOIN inter_cls USING (unique_id) GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT *, sum(abs_error) OVER m AS total, sum(volume) OVER m AS all_volume,
    sum(abs_error) OVER (PARTITION BY model ORDER BY abs_error DESC, cat_id NULLS FIRST, abc_class NULLS FIRST,
      demand_class NULLS FIRST ROWS UNBOUNDED PRECEDING) AS through
  FROM s WINDOW m AS (PARTITION BY model)
)
SELECT model, cat_id, abc_class, demand_class, n_series, abs_error,
  CASE WHEN total <> 0 THEN abs_error / total END AS error_share,
  CASE WHEN all_volume <> 0 THEN volume / all_volume END AS volume_share,
  CASE WHEN total <> 0 THEN through / total END AS cum_share,
  total <> 0 AND (through - abs_error) < 0.8 * total AS is_hotspot
FROM r
