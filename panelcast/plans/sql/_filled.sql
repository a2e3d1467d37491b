wk_last AS (SELECT max(ds) AS last_ds FROM weekly),
wk_first AS (SELECT unique_id, min(ds) AS first_ds FROM weekly GROUP BY 1),
grid AS (
  SELECT f.unique_id, CAST(unnest(generate_series(f.first_ds, l.last_ds, INTERVAL 7 DAY)) AS DATE) AS ds
  FROM wk_first f, wk_last l
),
filled AS (
  SELECT g.unique_id, g.ds, coalesce(w.y, 0.0) AS y, CASE WHEN w.y IS NULL THEN 1 ELSE 0 END AS is_gap
  FROM grid g LEFT JOIN weekly w ON w.unique_id = g.unique_id AND w.ds = g.ds
)
