WITH {{clean}}, {{weekly}}, {{filled}}, {{abc}}, {{rows}},
e AS (SELECT r.model, a.abc_class, r.y_pred - r.y AS e FROM rows_r r LEFT JOIN abc a USING (unique_id)),
m AS (SELECT model, abc_class, quantile_cont(e, 0.5) AS med FROM e GROUP BY 1, 2)
SELECT e.model, e.abc_class, count(*) AS n,
  CASE WHEN count(*) >= 3 AND var_pop(e.e) > 0 THEN skewness(e.e) END AS skew,
  CASE WHEN count(*) >= 4 AND var_pop(e.e) > 0 THEN kurtosis(e.e) END AS kurtosis,
  quantile_cont(abs(e.e - m.med), 0.5) AS mad
FROM e JOIN m ON m.model = e.model AND m.abc_class IS NOT DISTINCT FROM e.abc_class
GROUP BY e.model, e.abc_class
