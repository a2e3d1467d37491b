WITH {{clean}}, {{weekly}}, {{filled}}, {{calendar_weekly}}, {{prepared}},
a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE ds IS NULL) AS nd, count(*) FILTER (WHERE y < 0) AS neg,
    count(*) FILTER (WHERE y IS NULL) AS ny, count(*) FILTER (WHERE y = 0) AS z, quantile_cont(y, 0.5) AS med
  FROM prepared
), m AS (SELECT quantile_cont(abs(p.y - a.med), 0.5) AS mad FROM prepared p, a),
c AS (SELECT count(*) AS k FROM (SELECT unique_id FROM prepared GROUP BY 1
      HAVING count(DISTINCT y) + max(CASE WHEN y IS NULL THEN 1 ELSE 0 END) <= 1)),
o AS (SELECT count(*) FILTER (WHERE abs(p.y - a.med) / (1.4826 * m.mad) > 10) AS o FROM prepared p, a, m WHERE m.mad <> 0),
wd AS (SELECT isodow(ds) AS d, count(*) AS k FROM prepared WHERE ds IS NOT NULL GROUP BY 1),
share AS (SELECT max(k) / sum(k) AS s FROM wd)
SELECT 'date_type' AS key, 'pass' AS status, NULL::DOUBLE AS value
UNION ALL SELECT 'target_type', 'pass', NULL
UNION ALL SELECT 'missing_dates', CASE WHEN nd > 0 THEN 'fail' ELSE 'pass' END, nd FROM a
UNION ALL SELECT 'negative_target', CASE WHEN neg > 0 THEN 'fail' ELSE 'pass' END, neg FROM a
UNION ALL SELECT 'missing_target', CASE WHEN ny > 0 THEN 'warn' ELSE 'pass' END, ny FROM a
UNION ALL SELECT 'zero_share', 'info', z / n FROM a
UNION ALL SELECT 'constant_series', 'info', k FROM c
UNION ALL SELECT 'robust_outliers', CASE WHEN o > 0 THEN 'warn' ELSE 'pass' END, o FROM o, m WHERE m.mad <> 0
UNION ALL SELECT 'modal_weekday', CASE WHEN s > 0.95 THEN 'pass' ELSE 'warn' END, s FROM share
