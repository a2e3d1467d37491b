SELECT unique_id, item_id, store_id, ds, y,
  CASE WHEN item_id IS NULL OR store_id IS NULL THEN NULL ELSE item_id || '_' || store_id END AS series_id
FROM demand_daily
