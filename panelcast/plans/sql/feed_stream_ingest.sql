WITH {{clean}}, {{feed}}
SELECT c.unique_id, c.ds, c.y, 'panel' AS source FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.unique_id = c.unique_id AND b.ds = c.ds)
UNION ALL
SELECT unique_id, ds, y, 'feed' FROM best
