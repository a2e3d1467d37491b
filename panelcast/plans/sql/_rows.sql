rows_r AS (
  SELECT DISTINCT unique_id, cutoff, ds, model, y, y_pred FROM backtest_forecasts
  WHERE model NOT LIKE '%-lo%' AND model NOT LIKE '%-hi%' AND y IS NOT NULL AND y_pred IS NOT NULL
)
