WITH {{rows}}, {{benefit}},
q AS (SELECT unique_id, model, quantile_cont(abs(e), 0.9) AS p FROM rows_b GROUP BY 1, 2),
big AS (SELECT b.model, split_part(b.unique_id, '_', 1) AS cat_id, b.snap_days > 0 AS snap_ind
        FROM rows_b b JOIN q USING (unique_id, model) WHERE abs(b.e) > q.p),
g AS (SELECT model, cat_id, snap_ind, count(*) AS n_large FROM big GROUP BY 1, 2, 3)
SELECT model, cat_id, snap_ind, n_large, n_large / sum(n_large) OVER (PARTITION BY model, cat_id) AS share FROM g
