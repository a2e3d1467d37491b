WITH {{clean}}, {{price}},
r AS (
  SELECT unique_id, ds, y, string_split(unique_id, '_') AS t FROM clean WHERE y IS NOT NULL
),
f AS (
  SELECT r.*, list_distinct([c.event_name_1, c.event_name_2]) AS names, coalesce(u.p < 0.95 * u.m, false) AS promo,
    coalesce(CASE t[4] WHEN 'CA' THEN c.snap_CA WHEN 'WI' THEN c.snap_WI ELSE c.snap_TX END = 1, false) AS benefit
  FROM r LEFT JOIN calendar_days c ON c.date = r.ds
  LEFT JOIN usual u ON u.wm_yr_wk = c.wm_yr_wk AND len(t) = 5 AND u.item_id = t[1] || '_' || t[2] || '_' || t[3] AND u.store_id = t[4] || '_' || t[5]
),
d AS (
  SELECT unique_id, t, ds, y, 'event' AS driver, coalesce(len(names) > 0, false) AS active, names FROM f
  UNION ALL SELECT unique_id, t, ds, y, 'benefit', benefit, [NULL] FROM f
  UNION ALL SELECT unique_id, t, ds, y, 'promo', promo, [NULL] FROM f
),
k AS (SELECT unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS shift),
moved AS (SELECT unique_id, driver, CAST(ds + CAST(shift AS INTEGER) AS DATE) AS ds, y FROM d, k WHERE NOT active),
e AS (SELECT unique_id, driver, ds, avg(y) AS expected FROM moved GROUP BY ALL),
j AS (SELECT d.*, e.expected, unnest(d.names) AS event_name FROM d JOIN e USING (unique_id, driver, ds) WHERE active)
SELECT driver, event_name, CASE WHEN len(t) = 5 THEN t[1] || '_' || t[2] END AS dept_id, count(*) AS n, sum(y) AS units,
  sum(expected) AS expected_units, CASE WHEN sum(expected) > 0 THEN round(sum(y) / sum(expected) - 1, 9) END AS lift
FROM j GROUP BY ALL
