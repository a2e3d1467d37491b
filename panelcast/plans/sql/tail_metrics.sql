WITH {{rows}}, {{item}}
SELECT model, split_part(item_id, '_', 1) AS cat_id, avg(wmape) AS wmape_mean, quantile_cont(wmape, 0.1) AS wmape_p10,
  quantile_cont(wmape, 0.9) AS wmape_p90, avg(abs(bias)) AS abs_bias_mean, quantile_cont(bias, 0.1) AS bias_p10,
  quantile_cont(bias, 0.9) AS bias_p90
FROM item_m GROUP BY 1, 2
