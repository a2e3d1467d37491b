WITH {{clean}}, {{weekly}}, {{filled}}, {{calendar_weekly}}, {{prepared}},
recent AS (SELECT DISTINCT ds FROM prepared ORDER BY ds DESC LIMIT 8),
a AS (SELECT avg(CASE WHEN snap_CA IS NULL THEN 1.0 ELSE 0.0 END) AS m FROM prepared),
b AS (SELECT avg(CASE WHEN snap_CA IS NULL THEN 1.0 ELSE 0.0 END) AS m FROM prepared WHERE ds IN (SELECT ds FROM recent))
SELECT 'calendar_missing' AS key, CASE WHEN m >= 0.01 THEN 'warn' ELSE 'pass' END AS status, m AS value FROM a
UNION ALL SELECT 'calendar_missing_recent', CASE WHEN m >= 0.01 THEN 'warn' ELSE 'pass' END, m FROM b
