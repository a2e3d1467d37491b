WITH {{rows}}, {{fold_totals}}, {{series_metrics}}
SELECT unique_id, model, wmape, bias, jitter, wins / cells AS beat_rate, fva FROM sm_fva
