WITH a AS (SELECT DISTINCT unique_id, cat_id, store_id FROM series_attrs)
SELECT b.unique_id, b.cutoff, b.ds, b.model, b.y, b.y_pred, a.cat_id, a.store_id
FROM backtest_forecasts b LEFT JOIN a USING (unique_id)
