SELECT unique_id, cutoff, ds, model, y, y_pred FROM backtest_forecasts
