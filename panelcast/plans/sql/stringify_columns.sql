SELECT unique_id, item_id, store_id, strftime(ds, '%Y-%m-%d') AS ds,
  CASE WHEN y IS NULL OR isnan(y) THEN 'nan'
       WHEN y = floor(y) AND abs(y) < 1e15 THEN CAST(CAST(y AS BIGINT) AS VARCHAR) || '.0'
       ELSE CAST(y AS VARCHAR) END AS y
FROM demand_daily
