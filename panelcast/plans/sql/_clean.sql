clean AS (
  SELECT unique_id, min(item_id) AS item_id, min(store_id) AS store_id, ds, min(y) AS y
  FROM demand_daily WHERE ds IS NOT NULL GROUP BY unique_id, ds
)
