WITH {{rows}}, {{benefit}}
SELECT model, snap_days, count(*) AS n, avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error, max(abs(e)) AS max_abs_error,
  stddev_samp(e) AS sd_error
FROM rows_b GROUP BY 1, 2
