WITH {{clean}}, {{weekly}}, {{filled}}, {{series}},
l AS (
  SELECT *, lag(y, 1) OVER (PARTITION BY unique_id ORDER BY ds) AS l1,
    lag(y, 52) OVER (PARTITION BY unique_id ORDER BY ds) AS l52 FROM sp
)
SELECT unique_id,
  CASE WHEN max(n) >= 62 AND sum((y - m) * (y - m)) > 0 THEN sum((y - m) * (l1 - m)) / sum((y - m) * (y - m)) END AS acf_lag1,
  CASE WHEN max(n) >= 62 AND sum((y - m) * (y - m)) > 0 THEN sum((y - m) * (l52 - m)) / sum((y - m) * (y - m)) END AS acf_lag52
FROM l GROUP BY unique_id
