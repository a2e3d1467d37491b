WITH {{rows}},
l AS (
  SELECT unique_id, model, y_pred - y AS e,
    lag(y_pred - y, 1) OVER w AS l1, lag(y_pred - y, 2) OVER w AS l2, lag(y_pred - y, 3) OVER w AS l3
  FROM rows_r WINDOW w AS (PARTITION BY unique_id, model ORDER BY cutoff, ds, y, y_pred)
),
k AS (
  SELECT unique_id, model, 1 AS lag, e, l1 AS x FROM l
  UNION ALL SELECT unique_id, model, 2, e, l2 FROM l
  UNION ALL SELECT unique_id, model, 3, e, l3 FROM l
),
s AS (
  SELECT unique_id, model, lag, count(*) FILTER (WHERE x IS NOT NULL) AS n,
    covar_pop(e, x) AS c, stddev_pop(e) FILTER (WHERE x IS NOT NULL) AS se, stddev_pop(x) AS sx
  FROM k GROUP BY 1, 2, 3
)
SELECT unique_id, model, CAST(lag AS INTEGER) AS lag,
  CASE WHEN n >= 2 AND se > 0 AND sx > 0 THEN c / (se * sx) END AS r
FROM s
