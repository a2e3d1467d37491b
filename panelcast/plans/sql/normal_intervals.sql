WITH {{rows}},
s AS (SELECT model, stddev_pop(y - y_pred) AS sd FROM rows_r GROUP BY 1)
SELECT r.unique_id, r.cutoff, r.ds, r.model, r.y_pred - 1.2815515655446004 * s.sd AS lower,
  r.y_pred + 1.2815515655446004 * s.sd AS upper,
  (r.y_pred - 1.2815515655446004 * s.sd <= r.y AND r.y <= r.y_pred + 1.2815515655446004 * s.sd) AS within
FROM rows_r r JOIN s USING (model)
