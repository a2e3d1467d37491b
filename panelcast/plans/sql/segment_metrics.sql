WITH {{rows}}, {{fold_totals}}
SELECT split_part(unique_id, '_', 1) AS cat_id, model,
  CASE WHEN sum(A) <> 0 THEN sum(ae) / sum(A) END AS wmape, CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias,
  100.0 * count(*) FILTER (WHERE r < ar) / count(*) AS beat_rate_pct
FROM ft_r GROUP BY 1, 2
