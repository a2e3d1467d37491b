WITH {{rows}}, {{conformal}}
SELECT unique_id, cutoff, ds, model, lower, upper, within, safety_stock FROM conf
