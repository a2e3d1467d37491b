WITH {{rows}}, {{fold_totals}}, {{series_metrics}},
v AS (SELECT model, wmape FROM sm WHERE wmape IS NOT NULL),
b AS (SELECT quantile_cont(wmape, 0.05) AS lo, quantile_cont(wmape, 0.95) AS hi FROM v),
c AS (SELECT model, CASE WHEN wmape < lo THEN lo WHEN wmape > hi THEN hi ELSE wmape END AS x FROM v, b),
p AS (SELECT model, count(*) AS n, avg(x) AS mean, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
      quantile_cont(x, 0.75) AS q3 FROM c GROUP BY 1),
a AS (SELECT median AS am FROM p WHERE model = 'SN52')
SELECT model, n, mean, q1, median, q3, median - (SELECT am FROM a) AS delta,
  CASE WHEN (SELECT am FROM a) <> 0 THEN 100.0 * (median - (SELECT am FROM a)) / (SELECT am FROM a) END AS delta_pct
FROM p
