WITH k AS (SELECT unique_id, ds, count(*) AS n FROM demand_daily WHERE ds IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, datediff('day', lag(ds) OVER (PARTITION BY unique_id ORDER BY ds), ds) AS step FROM k),
per AS (SELECT unique_id, count(*) FILTER (WHERE step > 1) AS n_gaps, sum(n) - count(*) AS dup FROM s GROUP BY 1)
SELECT i.unique_id, CAST(coalesce(p.n_gaps, 0) AS BIGINT) AS n_gaps, CAST(coalesce(p.dup, 0) AS BIGINT) AS duplicate_keys
FROM (SELECT DISTINCT unique_id FROM demand_daily) i LEFT JOIN per p USING (unique_id)
