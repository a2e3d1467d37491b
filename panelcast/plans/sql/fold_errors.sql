WITH {{rows}}, {{fold_totals}}
SELECT unique_id, model, cutoff, F AS sum_forecast, A AS sum_actual, e AS error, ae AS abs_error FROM ft
