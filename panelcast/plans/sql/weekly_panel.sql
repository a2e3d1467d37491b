WITH {{clean}}, {{weekly}}
SELECT unique_id, ds, y FROM weekly
