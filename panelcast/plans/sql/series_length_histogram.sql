WITH {{clean}}, {{weekly}},
l AS (SELECT unique_id, count(*) AS n FROM weekly GROUP BY 1),
b AS (SELECT CAST(min(n) AS DOUBLE) AS lo, CAST(max(n) AS DOUBLE) AS hi FROM l),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)),
k AS (
  SELECT CAST(least(floor((n - lo) / ((hi - lo) / 50)) + 1, 50) AS INTEGER) AS bin, count(*) AS c
  FROM l, b WHERE hi > lo GROUP BY 1
)
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 50) AS lo,
  CASE WHEN bins.bin = 50 THEN hi ELSE lo + bins.bin * ((hi - lo) / 50) END AS hi, CAST(coalesce(k.c, 0) AS BIGINT) AS n_series
FROM bins CROSS JOIN b LEFT JOIN k ON k.bin = bins.bin WHERE b.hi > b.lo
UNION ALL
SELECT 1, lo, hi, (SELECT count(*) FROM l) FROM b WHERE hi = lo
