WITH fq_input AS (SELECT ds FROM demand_daily), {{frequency}},
d AS (SELECT * FROM demand_daily WHERE ds IS NOT NULL),
spd AS (SELECT ds, count(DISTINCT unique_id) AS n FROM d GROUP BY ds)
SELECT 'weeks' AS key, 'info' AS status, CAST(floor(datediff('day', min(ds), max(ds)) / 7) AS DOUBLE) AS value FROM d
UNION ALL SELECT 'series', 'info', count(DISTINCT unique_id) FROM d
UNION ALL SELECT 'step_days', CASE WHEN step_days IN (1, 7, 14, 28, 30, 31) THEN 'info' ELSE 'warn' END, step_days FROM fq
UNION ALL SELECT 'n_item_id', 'info', count(DISTINCT item_id) FROM series_attrs
UNION ALL SELECT 'n_dept_id', 'info', count(DISTINCT dept_id) FROM series_attrs
UNION ALL SELECT 'n_cat_id', 'info', count(DISTINCT cat_id) FROM series_attrs
UNION ALL SELECT 'n_store_id', 'info', count(DISTINCT store_id) FROM series_attrs
UNION ALL SELECT 'n_state_id', 'info', count(DISTINCT state_id) FROM series_attrs
UNION ALL SELECT 'min_series_per_date', 'info', min(n) FROM spd
UNION ALL SELECT 'max_series_per_date', 'info', max(n) FROM spd
