WITH {{clean}}, {{weekly}}, {{zero_filled}}, {{horizon}},
l AS (SELECT max(ds) AS last_ds FROM weekly),
c AS (SELECT CAST(last_ds - CAST(7 * (13 + (4 - fold) * 13) AS INTEGER) AS DATE) AS cutoff FROM l,
      (SELECT unnest(range(1, 5)) AS fold)),
s AS (SELECT DISTINCT unique_id FROM zf),
t AS (SELECT s.unique_id, c.cutoff, CAST(c.cutoff + 7 * hz.h AS DATE) AS ds FROM s, c, hz),
tr AS (
  SELECT z.unique_id, c.cutoff, max(z.y) FILTER (WHERE z.ds = c.cutoff) AS naive, avg(z.y) AS ma4
  FROM zf z JOIN c ON z.ds BETWEEN c.cutoff - 21 AND c.cutoff GROUP BY 1, 2
),
j AS (
  SELECT t.unique_id, t.cutoff, t.ds, a.y, tr.naive, tr.ma4, sn.y AS sn52
  FROM t LEFT JOIN zf a ON a.unique_id = t.unique_id AND a.ds = t.ds
  LEFT JOIN tr ON tr.unique_id = t.unique_id AND tr.cutoff = t.cutoff
  LEFT JOIN zf sn ON sn.unique_id = t.unique_id AND sn.ds = CAST(t.ds - 364 AS DATE)
)
SELECT unique_id, cutoff, ds, 'Naive' AS model, y, naive AS y_pred FROM j
UNION ALL SELECT unique_id, cutoff, ds, 'MA4', y, ma4 FROM j
UNION ALL SELECT unique_id, cutoff, ds, 'SN52', y, sn52 FROM j
