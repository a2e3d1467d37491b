WITH {{rows}}, {{conformal}}
SELECT model, split_part(unique_id, '_', 1) AS cat_id, count(*) AS n, avg(CASE WHEN within THEN 1.0 ELSE 0.0 END) AS coverage,
  avg(upper - lower) AS mean_width, quantile_cont(upper - lower, 0.5) AS median_width, stddev_pop(upper - lower) AS sd_width
FROM conf GROUP BY 1, 2
