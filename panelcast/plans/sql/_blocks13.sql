b13 AS (
  SELECT unique_id, floor((pos - 1) / 13) AS blk, avg(y) AS bm, stddev_pop(y) AS bs
  FROM sp WHERE floor((pos - 1) / 13) < floor(n / 13) GROUP BY 1, 2
)
