sm AS (
  SELECT unique_id, model,
    sum(ae) AS sae, sum(e) AS se, sum(A) AS sa,
    CASE WHEN sum(A) <> 0 THEN sum(ae) / sum(A) END AS wmape,
    CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias,
    CASE WHEN count(*) FILTER (WHERE A = 0 AND e <> 0) > 0 THEN NULL
         ELSE stddev_samp(r) FILTER (WHERE NOT (A = 0 AND e = 0)) END AS jitter,
    count(*) FILTER (WHERE r < ar) AS wins, count(*) AS cells
  FROM ft_r GROUP BY 1, 2
),
sm_fva AS (
  SELECT *, max(CASE WHEN model = 'SN52' THEN wmape END) OVER (PARTITION BY unique_id) - wmape AS fva FROM sm
)
