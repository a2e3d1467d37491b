WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}}, {{filled}}, {{series}}, {{intermittency}},
c AS (SELECT CAST(max(ds) - CAST(7 * 13 * k AS INTEGER) AS DATE) AS cutoff FROM weekly, (SELECT unnest(range(1, 5)) AS k) GROUP BY k),
z AS (SELECT *, string_split(unique_id, '_') AS t FROM zf),
g AS (
  SELECT 'item' AS method, unique_id, ds, y, CASE WHEN len(t) = 5 THEN t[1] || '_' || t[2] || '_' || t[3] ELSE '' END AS node FROM z
  UNION ALL SELECT 'dept', unique_id, ds, y, CASE WHEN len(t) = 5 THEN t[1] || '_' || t[2] ELSE '' END FROM z
  UNION ALL SELECT 'total', unique_id, ds, y, '' FROM z
),
w AS (SELECT method, node, ds, sum(y) AS y FROM g GROUP BY ALL),
own AS (SELECT unique_id, cutoff, sum(y) AS v FROM zf JOIN c ON ds > cutoff - 364 AND ds <= cutoff GROUP BY ALL),
whole AS (SELECT method, node, cutoff, sum(y) AS v FROM w JOIN c ON ds > cutoff - 364 AND ds <= cutoff GROUP BY ALL),
nodes AS (SELECT DISTINCT method, node, unique_id FROM g),
p AS (
  SELECT n.method, n.unique_id, CAST(o.cutoff + 7 * hz.h AS DATE) AS ds, CASE WHEN a.v > 0 THEN w.y * o.v / a.v ELSE 0 END AS y_pred
  FROM nodes n JOIN own o USING (unique_id) JOIN whole a ON a.method = n.method AND a.node = n.node AND a.cutoff = o.cutoff
  CROSS JOIN hz JOIN w ON w.method = n.method AND w.node = n.node AND w.ds = CAST(o.cutoff + 7 * hz.h - 364 AS DATE)
  UNION ALL SELECT 'series', unique_id, CAST(c.cutoff + 7 * hz.h AS DATE), zf.y FROM c CROSS JOIN hz JOIN zf ON zf.ds = CAST(c.cutoff + 7 * hz.h - 364 AS DATE)
),
r AS (
  SELECT method, demand_class, count(DISTINCT unique_id) AS n_series, sum(abs(y_pred - zf.y)) AS miss, sum(y_pred - zf.y) AS e, sum(zf.y) AS y
  FROM p JOIN zf USING (unique_id, ds) LEFT JOIN inter_cls USING (unique_id) GROUP BY ALL
),
q AS (SELECT *, CASE WHEN y <> 0 THEN miss / y END AS wm FROM r)
SELECT method, demand_class, n_series, round(wm, 9) AS wmape, CASE WHEN y <> 0 THEN round(e / y, 9) END AS bias,
  round(max(CASE WHEN method = 'series' THEN wm END) OVER (PARTITION BY demand_class) - wm, 9) AS fva
FROM q
