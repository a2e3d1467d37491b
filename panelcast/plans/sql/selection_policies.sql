WITH {{clean}}, {{weekly}}, {{filled}},
b AS (SELECT * FROM backtest_forecasts WHERE model NOT LIKE '%-lo%' AND model NOT LIKE '%-hi%'),
actual AS (SELECT unique_id, ds, min(y) AS y FROM b GROUP BY ALL),
pred AS (SELECT unique_id, cutoff, ds, model, min(y_pred) AS p FROM b GROUP BY ALL),
whole AS (
  SELECT unique_id, cutoff, ds, median(p) AS med FROM pred GROUP BY ALL HAVING count(p) = (SELECT count(DISTINCT model) FROM b)
),
e AS (
  SELECT unique_id, cutoff, model, sum(p) - sum(y) AS e, sum(y) AS y FROM whole JOIN pred USING (unique_id, cutoff, ds) JOIN actual USING (unique_id, ds)
  WHERE y IS NOT NULL GROUP BY ALL
),
med AS (SELECT unique_id, cutoff, sum(med) - sum(y) AS e FROM whole JOIN actual USING (unique_id, ds) WHERE y IS NOT NULL GROUP BY ALL),
tested AS (SELECT DISTINCT cutoff FROM e WHERE cutoff > (SELECT min(cutoff) FROM e)),
h AS (
  SELECT f.unique_id, t.cutoff, f.y, row_number() OVER (PARTITION BY f.unique_id, t.cutoff ORDER BY f.ds) AS pos FROM filled f JOIN tested t ON f.ds <= t.cutoff
),
m AS (
  SELECT unique_id, cutoff, CASE WHEN avg(y) > 0 THEN var_pop(y) / avg(y) / avg(y) END AS cv2,
    CASE WHEN count(*) FILTER (WHERE y > 0) >= 2 THEN (max(pos) FILTER (WHERE y > 0) - min(pos) FILTER (WHERE y > 0)) / (count(*) FILTER (WHERE y > 0) - 1) ELSE count(*) END AS adi
  FROM h GROUP BY ALL
),
k AS (
  SELECT unique_id, cutoff, CASE WHEN adi < 1.32 THEN CASE WHEN cv2 < 0.49 THEN 'Smooth' ELSE 'Erratic' END
    ELSE CASE WHEN cv2 < 0.49 THEN 'Intermittent' ELSE 'Lumpy' END END AS demand_class
  FROM m
),
past AS (SELECT t.cutoff, e.unique_id, e.model, abs(e.e) AS ae, k.demand_class FROM tested t JOIN e ON e.cutoff < t.cutoff LEFT JOIN k ON k.unique_id = e.unique_id AND k.cutoff = t.cutoff),
sums AS (
  SELECT 'global' AS policy, cutoff, '' AS node, model, sum(ae) AS s FROM past GROUP BY ALL
  UNION ALL SELECT 'class', cutoff, demand_class, model, sum(ae) FROM past WHERE demand_class IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'series', cutoff, unique_id, model, sum(ae) FROM past GROUP BY ALL
),
low AS (SELECT *, min(s) OVER (PARTITION BY policy, cutoff, node) AS least FROM sums),
pick AS (SELECT policy, cutoff, node, min(model) AS model FROM low WHERE s <= least + 1e-6 GROUP BY ALL),
s AS (SELECT DISTINCT e.unique_id, e.cutoff, e.y, k.demand_class FROM e JOIN tested USING (cutoff) LEFT JOIN k ON k.unique_id = e.unique_id AND k.cutoff = e.cutoff),
u AS (
  SELECT s.*, p.policy, coalesce(o.model, g.model) AS model FROM s CROSS JOIN (SELECT unnest(['global', 'class', 'series']) AS policy) p
  JOIN pick g ON g.policy = 'global' AND g.cutoff = s.cutoff
  LEFT JOIN pick o ON o.policy = p.policy AND o.cutoff = s.cutoff AND o.node = CASE p.policy WHEN 'class' THEN s.demand_class WHEN 'series' THEN s.unique_id ELSE '' END
  UNION ALL SELECT s.*, 'anchor', 'SN52' FROM s
),
r AS (
  SELECT u.policy, u.cutoff, u.y, e.e FROM u JOIN e ON e.unique_id = u.unique_id AND e.cutoff = u.cutoff AND e.model = u.model
  UNION ALL SELECT 'median', s.cutoff, s.y, med.e FROM s JOIN med USING (unique_id, cutoff)
),
q AS (SELECT policy, cutoff, count(*) AS n_series, sum(abs(e)) AS miss, sum(e) AS e, sum(y) AS y FROM r GROUP BY ALL),
w AS (SELECT *, CASE WHEN y <> 0 THEN miss / y END AS wm FROM q)
SELECT policy, cutoff, n_series, round(wm, 9) AS wmape, CASE WHEN y <> 0 THEN round(e / y, 9) END AS bias,
  round(max(CASE WHEN policy = 'anchor' THEN wm END) OVER (PARTITION BY cutoff) - wm, 9) AS fva
FROM w
