cal AS (SELECT *, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS wk FROM calendar_days),
cal_base AS (
  SELECT wk AS ds,
    arg_min(wm_yr_wk, date) FILTER (WHERE wm_yr_wk IS NOT NULL) AS wm_yr_wk,
    arg_min(month, date) FILTER (WHERE month IS NOT NULL) AS month,
    arg_min(year, date) FILTER (WHERE year IS NOT NULL) AS year,
    CAST(max(snap_CA) AS INTEGER) AS snap_CA, CAST(max(snap_TX) AS INTEGER) AS snap_TX,
    CAST(max(snap_WI) AS INTEGER) AS snap_WI
  FROM cal GROUP BY wk
),
ev AS (
  SELECT wk, 1 AS slot, event_name_1 AS v, 'name' AS kind, date FROM cal WHERE event_name_1 IS NOT NULL
  UNION ALL SELECT wk, 2, event_name_2, 'name', date FROM cal WHERE event_name_2 IS NOT NULL
  UNION ALL SELECT wk, 1, event_type_1, 'type', date FROM cal WHERE event_type_1 IS NOT NULL
  UNION ALL SELECT wk, 2, event_type_2, 'type', date FROM cal WHERE event_type_2 IS NOT NULL
),
ev_first AS (SELECT wk, slot, kind, v, min(date) AS d FROM ev GROUP BY ALL),
ev_list AS (
  SELECT wk, kind, list(v ORDER BY slot, d, v) AS vals FROM ev_first GROUP BY wk, kind
),
cal_weekly AS (
  SELECT b.*,
    coalesce(n.vals, CAST([] AS VARCHAR[])) AS event_names,
    coalesce(t.vals, CAST([] AS VARCHAR[])) AS event_types
  FROM cal_base b
  LEFT JOIN ev_list n ON n.wk = b.ds AND n.kind = 'name'
  LEFT JOIN ev_list t ON t.wk = b.ds AND t.kind = 'type'
)
