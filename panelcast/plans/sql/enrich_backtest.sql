SELECT unique_id, cutoff, ds, model, y, y_pred, y_pred - y AS error, abs(y_pred - y) AS abs_error FROM backtest_forecasts
