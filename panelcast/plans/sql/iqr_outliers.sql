WITH {{clean}}, {{weekly}}, {{filled}},
p AS (SELECT * FROM filled WHERE y > 0),
q AS (SELECT unique_id, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3, count(*) AS k FROM p GROUP BY 1),
o AS (
  SELECT q.unique_id, q.k, count(*) FILTER (WHERE p.y < q.q1 - 1.5 * (q.q3 - q.q1) OR p.y > q.q3 + 1.5 * (q.q3 - q.q1)) AS o
  FROM q JOIN p USING (unique_id) GROUP BY q.unique_id, q.k
)
SELECT i.unique_id,
  CAST(CASE WHEN coalesce(k, 0) >= 10 THEN o ELSE 0 END AS BIGINT) AS n_outliers,
  CASE WHEN coalesce(k, 0) >= 10 THEN o / k ELSE 0.0 END AS outlier_pct,
  CASE WHEN coalesce(k, 0) >= 10 THEN o / k ELSE 0.0 END > 0.02 AS has_outliers
FROM (SELECT DISTINCT unique_id FROM filled) i LEFT JOIN o USING (unique_id)
