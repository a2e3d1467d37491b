weekly AS (
  SELECT unique_id, CAST(ds - CAST(dayofweek(ds) AS INTEGER) AS DATE) AS ds, CAST(coalesce(sum(y), 0) AS DOUBLE) AS y
  FROM clean GROUP BY 1, 2
)
