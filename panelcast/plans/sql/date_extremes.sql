WITH d AS (SELECT DISTINCT ds FROM demand_daily WHERE ds IS NOT NULL),
s AS (SELECT CAST(floor(datediff('day', min(ds), max(ds)) / 7) + 1 AS BIGINT) AS span_weeks FROM d),
f AS (SELECT ds, row_number() OVER (ORDER BY ds) AS r FROM d),
l AS (SELECT ds, row_number() OVER (ORDER BY ds DESC) AS r FROM d)
SELECT 'first' AS kind, CAST(r AS INTEGER) AS rank, ds, span_weeks FROM f, s WHERE r <= 5
UNION ALL SELECT 'last', CAST(r AS INTEGER), ds, span_weeks FROM l, s WHERE r <= 5
