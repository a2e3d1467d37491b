WITH {{clean}}, {{weekly}}, {{filled}},
p AS (SELECT unique_id, y, avg(y) OVER (PARTITION BY unique_id) AS mu FROM filled WHERE y > 0),
s AS (
  SELECT unique_id, count(*) AS k, avg((y - mu) ^ 2) AS m2, avg((y - mu) ^ 3) AS m3, avg((y - mu) ^ 4) AS m4,
    stddev_pop(ln(1 + y)) / avg(ln(1 + y)) AS cvl, stddev_pop(y) / avg(y) AS cvy
  FROM p GROUP BY unique_id
)
SELECT i.unique_id,
  CASE WHEN k >= 10 AND m2 > 0 THEN m3 / m2 ^ 1.5 END AS skewness,
  CASE WHEN k >= 10 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
  CASE WHEN k >= 10 THEN coalesce(cvl < cvy, false) END AS log_beneficial
FROM (SELECT DISTINCT unique_id FROM filled) i LEFT JOIN s USING (unique_id)
