SELECT unique_id, count(ds) AS n_rows, count(DISTINCT ds) AS n_dates, min(ds) AS first_ds, max(ds) AS last_ds,
  CAST(coalesce(sum(y), 0) AS DOUBLE) AS total_y
FROM demand_daily GROUP BY unique_id
