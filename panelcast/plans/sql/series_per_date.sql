SELECT ds, count(DISTINCT unique_id) AS n_series FROM demand_daily WHERE ds IS NOT NULL GROUP BY ds
