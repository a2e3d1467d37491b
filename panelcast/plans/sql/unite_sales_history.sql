WITH {{clean}}, {{feed}},
wide AS (
  SELECT u.id AS unique_id, c.date AS ds, CAST(u.units AS DOUBLE) AS y
  FROM (FROM daily_units_wide UNPIVOT INCLUDE NULLS (units FOR d IN (COLUMNS('^d_[0-9]+$')))) u JOIN calendar_days c ON c.d = u.d
),
every AS (
  SELECT unique_id, ds, y, 1 AS rank, 'panel' AS source FROM clean
  UNION ALL SELECT unique_id, ds, y, 2, 'wide' FROM wide
  UNION ALL SELECT unique_id, ds, y, 3, 'feed' FROM best
)
SELECT unique_id, ds, y, source FROM every QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY rank DESC) = 1
