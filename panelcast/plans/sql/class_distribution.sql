WITH {{clean}}, {{weekly}}, {{filled}}, {{series}}, {{intermittency}},
c AS (SELECT split_part(unique_id, '_', 1) AS cat_id, demand_class FROM inter_cls),
g AS (SELECT DISTINCT cat_id FROM c UNION ALL SELECT NULL),
k AS (SELECT * FROM (VALUES ('Smooth', 0), ('Erratic', 1), ('Intermittent', 2), ('Lumpy', 3)) v(demand_class, ord)),
cnt AS (
  SELECT g.cat_id, k.demand_class, k.ord,
    (SELECT count(*) FROM c WHERE (g.cat_id IS NULL OR c.cat_id = g.cat_id) AND c.demand_class = k.demand_class) AS n
  FROM g, k
)
SELECT cat_id, demand_class, CAST(n AS BIGINT) AS n_series, n / sum(n) OVER (PARTITION BY cat_id) AS share,
  row_number() OVER (PARTITION BY cat_id ORDER BY n DESC, ord) = 1 AS is_dominant
FROM cnt
