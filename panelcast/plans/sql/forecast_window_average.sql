WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}},
r AS (SELECT unique_id, ds, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS k FROM zf),
a AS (SELECT unique_id, max(ds) AS t, avg(y) FILTER (WHERE k <= 4) AS m FROM r GROUP BY 1)
SELECT unique_id, CAST(t + 7 * hz.h AS DATE) AS ds, 'MA4' AS model, m AS y_pred FROM a, hz
