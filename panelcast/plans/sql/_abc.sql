abc_t AS (SELECT unique_id, sum(y) AS total_volume FROM filled GROUP BY 1),
abc_r AS (
  SELECT *, sum(total_volume) OVER (ORDER BY total_volume DESC, unique_id ROWS UNBOUNDED PRECEDING) AS through,
    sum(total_volume) OVER () AS grand
  FROM abc_t
),
abc AS (
  SELECT unique_id, CASE WHEN grand = 0 THEN 'C' WHEN (through - total_volume) / grand < 0.8 THEN 'A'
       WHEN (through - total_volume) / grand < 0.95 THEN 'B' ELSE 'C' END AS abc_class
  FROM abc_r
)
