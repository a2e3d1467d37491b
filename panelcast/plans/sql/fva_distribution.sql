WITH {{rows}}, {{item}},
f AS (SELECT model, max(CASE WHEN model = 'SN52' THEN wmape END) OVER (PARTITION BY item_id) - wmape AS fva FROM item_m)
SELECT model, 100 * avg(fva) AS fva_mean, 100 * stddev_samp(fva) AS fva_sd, 100 * quantile_cont(fva, 0.5) AS fva_median
FROM f GROUP BY model
