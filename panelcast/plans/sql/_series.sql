sp AS (
  SELECT unique_id, ds, y,
    row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS pos,
    count(*) OVER (PARTITION BY unique_id) AS n,
    avg(y) OVER (PARTITION BY unique_id) AS m
  FROM filled
)
