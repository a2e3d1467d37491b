WITH a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE unique_id IS NULL) AS n_uid, count(*) FILTER (WHERE item_id IS NULL) AS n_item,
    count(*) FILTER (WHERE store_id IS NULL) AS n_store, count(*) FILTER (WHERE ds IS NULL) AS n_ds,
    count(*) FILTER (WHERE y IS NULL) AS n_y,
    count(*) FILTER (WHERE item_id IS NULL OR store_id IS NULL) AS orphans,
    avg(CASE WHEN y = 0 OR y IS NULL THEN 1.0 ELSE 0.0 END) AS zom
  FROM demand_daily
), d AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM demand_daily))
SELECT 'null:unique_id' AS key, CAST(n_uid AS DOUBLE) AS value FROM a
UNION ALL SELECT 'null:item_id', n_item FROM a
UNION ALL SELECT 'null:store_id', n_store FROM a
UNION ALL SELECT 'null:ds', n_ds FROM a
UNION ALL SELECT 'null:y', n_y FROM a
UNION ALL SELECT 'orphans', orphans FROM a
UNION ALL SELECT 'duplicates', a.n - d.k FROM a, d
UNION ALL SELECT 'zero_or_missing_share', zom FROM a
