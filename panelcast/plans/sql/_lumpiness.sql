b52 AS (
  SELECT unique_id, floor((pos - 1) / 52) AS blk, var_samp(y) AS bv, avg(y) AS bm
  FROM sp WHERE floor((pos - 1) / 52) < floor(n / 52) GROUP BY 1, 2
),
lump AS (
  SELECT i.unique_id,
    CASE WHEN coalesce(s.k, 0) >= 2 THEN s.l ELSE 0.0 END AS lumpiness,
    CASE WHEN coalesce(s.k, 0) >= 2 THEN s.st ELSE 0.0 END AS stability
  FROM (SELECT DISTINCT unique_id FROM filled) i
  LEFT JOIN (SELECT unique_id, count(*) AS k, var_samp(bv) AS l, var_samp(bm) AS st FROM b52 GROUP BY 1) s USING (unique_id)
)
