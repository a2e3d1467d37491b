WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}},
a AS (SELECT unique_id, max(ds) AS t, count(*) AS n FROM zf GROUP BY 1)
SELECT a.unique_id, CAST(a.t + 7 * hz.h AS DATE) AS ds, 'SN52' AS model,
  CASE WHEN a.n >= 52 THEN z.y END AS y_pred
FROM a CROSS JOIN hz LEFT JOIN zf z ON z.unique_id = a.unique_id AND z.ds = CAST(a.t + 7 * hz.h - 364 AS DATE)
