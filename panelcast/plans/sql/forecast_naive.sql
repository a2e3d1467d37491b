WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}},
last AS (SELECT unique_id, max(ds) AS t FROM zf GROUP BY 1)
SELECT l.unique_id, CAST(l.t + 7 * hz.h AS DATE) AS ds, 'Naive' AS model, z.y AS y_pred
FROM last l JOIN zf z ON z.unique_id = l.unique_id AND z.ds = l.t, hz
