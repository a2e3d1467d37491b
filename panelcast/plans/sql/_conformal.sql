cq AS (SELECT model, quantile_cont(y - y_pred, 0.1) AS qlo, quantile_cont(y - y_pred, 0.9) AS qhi FROM rows_r GROUP BY 1),
conf AS (
  SELECT r.unique_id, r.cutoff, r.ds, r.model, r.y, r.y_pred + q.qlo AS lower, r.y_pred + q.qhi AS upper,
    (r.y_pred + q.qlo <= r.y AND r.y <= r.y_pred + q.qhi) AS within, q.qhi AS safety_stock
  FROM rows_r r JOIN cq q USING (model)
)
