SELECT unique_id, item_id, store_id, ds, y FROM demand_daily
