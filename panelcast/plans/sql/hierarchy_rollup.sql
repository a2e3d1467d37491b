WITH {{clean}}, {{weekly}},
a AS (SELECT DISTINCT unique_id, cat_id, dept_id FROM series_attrs),
j AS (SELECT w.ds, w.y, a.cat_id, a.dept_id FROM weekly w LEFT JOIN a USING (unique_id))
SELECT 'total' AS level, NULL::VARCHAR AS cat_id, NULL::VARCHAR AS dept_id, ds, sum(y) AS y FROM j GROUP BY ds
UNION ALL
SELECT 'cat', cat_id, NULL, ds, sum(y) FROM j WHERE cat_id IS NOT NULL GROUP BY cat_id, ds
UNION ALL
SELECT 'dept', cat_id, dept_id, ds, sum(y) FROM j WHERE cat_id IS NOT NULL GROUP BY cat_id, dept_id, ds
