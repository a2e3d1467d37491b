pw AS (
  SELECT unique_id, y AS a, lead(y, 1) OVER w AS b, lead(y, 2) OVER w AS c
  FROM filled WINDOW w AS (PARTITION BY unique_id ORDER BY ds)
),
pat AS (
  SELECT unique_id,
    ((b < a)::INT + (c < a)::INT) * 9 + ((a <= b)::INT + (c < b)::INT) * 3 + ((a <= c)::INT + (b <= c)::INT) AS code
  FROM pw WHERE b IS NOT NULL AND c IS NOT NULL
),
pc AS (SELECT unique_id, code, count(*) AS k FROM pat GROUP BY 1, 2),
pp AS (SELECT unique_id, k / sum(k) OVER (PARTITION BY unique_id) AS pr FROM pc),
perm AS (
  SELECT i.unique_id, e.pe AS permutation_entropy
  FROM (SELECT DISTINCT unique_id FROM filled) i
  LEFT JOIN (SELECT unique_id, -sum(pr * ln(pr)) / ln(6) AS pe FROM pp GROUP BY 1) e USING (unique_id)
)
