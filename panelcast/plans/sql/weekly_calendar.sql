WITH {{calendar_weekly}}
SELECT ds, wm_yr_wk, month, year, snap_CA, snap_TX, snap_WI, event_names, event_types FROM cal_weekly
