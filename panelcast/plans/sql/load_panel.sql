WITH i AS (SELECT unique_id, ds, y, string_split(unique_id, '_') AS t FROM demand_daily)
SELECT unique_id, ds, CASE WHEN isfinite(y) THEN y END AS y,
  CASE WHEN len(t) = 5 THEN t[1] END AS cat_id,
  CASE WHEN len(t) = 5 THEN t[1] || '_' || t[2] END AS dept_id,
  CASE WHEN len(t) = 5 THEN t[1] || '_' || t[2] || '_' || t[3] END AS item_id,
  CASE WHEN len(t) = 5 THEN t[4] END AS state_id,
  CASE WHEN len(t) = 5 THEN t[4] || '_' || t[5] END AS store_id
FROM i
