WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}}, {{croston}},
a AS (SELECT unique_id, max(ds) AS t FROM zf GROUP BY 1)
SELECT a.unique_id, CAST(a.t + 7 * hz.h AS DATE) AS ds, 'CrostonClassic' AS model,
  coalesce(s.st.z / s.st.p, 0.0) AS y_pred
FROM a CROSS JOIN hz LEFT JOIN croston s USING (unique_id)
