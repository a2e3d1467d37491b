WITH w AS (
  SELECT CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS ds,
    sum(snap_CA) AS CA, sum(snap_TX) AS TX, sum(snap_WI) AS WI
  FROM calendar_days GROUP BY 1
)
SELECT ds, 'CA' AS state_id, CAST(CA AS INTEGER) AS snap_days FROM w
UNION ALL SELECT ds, 'TX', CAST(TX AS INTEGER) FROM w
UNION ALL SELECT ds, 'WI', CAST(WI AS INTEGER) FROM w
