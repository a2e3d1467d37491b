WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}}, {{filled}}, {{series}}, {{intermittency}}, {{rows}}, {{fold_totals}}, {{croston}},
a AS (
  SELECT unique_id, max(ds) AS t, count(*) AS n, arg_max(y, ds) AS naive, list_avg(list(y ORDER BY ds DESC)[1:4]) AS ma4 FROM zf GROUP BY 1
),
f AS (
  SELECT a.unique_id, CAST(a.t + 7 * hz.h AS DATE) AS ds, a.naive, a.ma4, CASE WHEN a.n >= 52 THEN z.y END AS sn52, coalesce(s.st.z / s.st.p, 0.0) AS cr
  FROM a CROSS JOIN hz LEFT JOIN zf z ON z.unique_id = a.unique_id AND z.ds = CAST(a.t + 7 * hz.h - 364 AS DATE)
  LEFT JOIN croston s ON s.unique_id = a.unique_id
),
fc AS (
  SELECT unique_id, ds, 'Naive' AS model, naive AS y_pred FROM f UNION ALL SELECT unique_id, ds, 'MA4', ma4 FROM f
  UNION ALL SELECT unique_id, ds, 'SN52', sn52 FROM f UNION ALL SELECT unique_id, ds, 'CrostonClassic', cr FROM f
),
score AS (
  SELECT demand_class, model, CASE WHEN sum(A) <> 0 THEN round(sum(ae) / sum(A), 9) END AS wmape
  FROM ft JOIN inter_cls USING (unique_id) GROUP BY ALL
),
ranked AS (
  SELECT k.demand_class, m.model, row_number() OVER (
    PARTITION BY k.demand_class ORDER BY wmape IS NULL, wmape, wmape IS NULL AND m.model <> 'Naive', m.model) AS place
  FROM (SELECT DISTINCT demand_class FROM inter_cls) k CROSS JOIN (SELECT DISTINCT model FROM fc) m
  LEFT JOIN score s ON s.demand_class = k.demand_class AND s.model = m.model
),
usable AS (SELECT unique_id, model FROM fc GROUP BY ALL HAVING count(*) FILTER (WHERE y_pred >= 0) = 13),
best AS (
  SELECT unique_id, arg_min(model, place) AS model FROM usable JOIN inter_cls USING (unique_id) JOIN ranked USING (demand_class, model) GROUP BY 1
),
s AS (
  SELECT f.unique_id, f.ds, b.model, fc.y_pred, string_split(f.unique_id, '_') AS t
  FROM f LEFT JOIN best b USING (unique_id) LEFT JOIN fc ON fc.unique_id = f.unique_id AND fc.ds = f.ds AND fc.model = b.model
)
SELECT 'series' AS level, unique_id AS node, ds, model, y_pred FROM s
UNION ALL SELECT 'cat', CASE WHEN len(t) = 5 THEN t[1] END AS node, ds, NULL, coalesce(sum(y_pred), 0) FROM s GROUP BY node, ds
UNION ALL SELECT 'dept', CASE WHEN len(t) = 5 THEN t[1] || '_' || t[2] END AS node, ds, NULL, coalesce(sum(y_pred), 0) FROM s GROUP BY node, ds
UNION ALL SELECT 'total', 'all', ds, NULL, coalesce(sum(y_pred), 0) FROM s GROUP BY ds
