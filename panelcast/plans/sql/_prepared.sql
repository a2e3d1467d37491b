attrs AS (SELECT DISTINCT unique_id, item_id, dept_id, cat_id, store_id, state_id FROM series_attrs),
prepared AS (
  SELECT f.unique_id, f.ds, f.y, f.is_gap, a.item_id, a.dept_id, a.cat_id, a.store_id, a.state_id,
    c.wm_yr_wk, c.month, c.year, c.snap_CA, c.snap_TX, c.snap_WI, c.event_names
  FROM filled f LEFT JOIN attrs a ON a.unique_id = f.unique_id LEFT JOIN cal_weekly c ON c.ds = f.ds
)
