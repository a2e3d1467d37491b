SELECT unique_id, cutoff, ds, model, y, y_pred FROM backtest_forecasts
WHERE datediff('day', cutoff, ds) / 7.0 BETWEEN 1 AND 4
