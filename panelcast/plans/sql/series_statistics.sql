WITH {{clean}}, {{weekly}}, {{filled}}
SELECT unique_id, count(*) AS series_length, sum(y) AS total, avg(y) AS mean, var_samp(y) AS var, min(y) AS min,
  max(y) AS max, quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.9) AS p90,
  CASE WHEN avg(y) <> 0 AND count(*) >= 2 THEN (stddev_samp(y) / avg(y)) ^ 2 END AS cv2
FROM filled GROUP BY unique_id
