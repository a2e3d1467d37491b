inter_base AS (
  SELECT unique_id, count(*) AS n, count(*) FILTER (WHERE y = 0) AS z, avg(y) AS mean, stddev_pop(y) AS sd,
    min(pos) FILTER (WHERE y > 0) AS i1, max(pos) FILTER (WHERE y > 0) AS ip, count(*) FILTER (WHERE y > 0) AS p
  FROM sp GROUP BY unique_id
),
inter AS (
  SELECT unique_id, z / n AS zero_pct, CASE WHEN mean > 0 THEN sd / mean END AS cv,
    CASE WHEN mean > 0 THEN (sd / mean) * (sd / mean) END AS cv2,
    CASE WHEN p >= 2 THEN (ip - i1) / (p - 1) ELSE CAST(n AS DOUBLE) END AS adi
  FROM inter_base
),
inter_cls AS (
  SELECT *, CASE WHEN adi < 1.32 THEN CASE WHEN cv2 < 0.49 THEN 'Smooth' ELSE 'Erratic' END
                 ELSE CASE WHEN cv2 < 0.49 THEN 'Intermittent' ELSE 'Lumpy' END END AS demand_class
  FROM inter
)
