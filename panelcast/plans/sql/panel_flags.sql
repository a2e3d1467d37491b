WITH a AS (SELECT avg(CASE WHEN y = 0 THEN 1.0 ELSE 0.0 END) AS zs, count(*) FILTER (WHERE y IS NULL) AS ny FROM demand_daily),
spd AS (SELECT ds, count(DISTINCT unique_id) AS n FROM demand_daily WHERE ds IS NOT NULL GROUP BY ds),
s AS (SELECT max(n) - min(n) AS spread FROM spd)
SELECT 'high_zero_share' AS key, 'warn' AS status, zs AS value FROM a WHERE zs > 0.30
UNION ALL SELECT 'missing_target', 'fail', ny FROM a WHERE ny > 0
UNION ALL SELECT 'uneven_series_per_date', 'warn', spread FROM s WHERE spread > 0
