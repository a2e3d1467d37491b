zf_bounds AS (SELECT min(ds) AS first_ds, max(ds) AS last_ds FROM weekly),
zf_grid AS (
  SELECT s.unique_id, CAST(unnest(generate_series(b.first_ds, b.last_ds, INTERVAL 7 DAY)) AS DATE) AS ds
  FROM (SELECT DISTINCT unique_id FROM weekly) s, zf_bounds b
),
zf AS (
  SELECT g.unique_id, g.ds, coalesce(w.y, 0.0) AS y
  FROM zf_grid g LEFT JOIN weekly w ON w.unique_id = g.unique_id AND w.ds = g.ds
)
