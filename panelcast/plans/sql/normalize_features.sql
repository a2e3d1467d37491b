WITH {{clean}}, {{weekly}}, {{filled}}, {{series}}, {{intermittency}}, {{permutation}}, {{lumpiness}},
f AS (
  SELECT i.unique_id, p.permutation_entropy, i.adi, l.lumpiness
  FROM inter_cls i LEFT JOIN perm p USING (unique_id) LEFT JOIN lump l USING (unique_id)
),
cap AS (SELECT quantile_cont(permutation_entropy, 0.95) AS pe, quantile_cont(adi, 0.95) AS ad, quantile_cont(lumpiness, 0.95) AS lu FROM f),
c AS (
  SELECT unique_id,
    CASE WHEN permutation_entropy > cap.pe THEN cap.pe ELSE permutation_entropy END AS pe,
    CASE WHEN adi > cap.ad THEN cap.ad ELSE adi END AS ad,
    CASE WHEN lumpiness > cap.lu THEN cap.lu ELSE lumpiness END AS lu
  FROM f, cap
),
b AS (SELECT min(pe) AS pe0, max(pe) AS pe1, min(ad) AS ad0, max(ad) AS ad1, min(lu) AS lu0, max(lu) AS lu1 FROM c)
SELECT unique_id,
  CASE WHEN pe IS NULL THEN NULL WHEN pe1 = pe0 THEN 0.0 ELSE (pe - pe0) / (pe1 - pe0) END AS permutation_entropy,
  CASE WHEN ad IS NULL THEN NULL WHEN ad1 = ad0 THEN 0.0 ELSE (ad - ad0) / (ad1 - ad0) END AS adi,
  CASE WHEN lu IS NULL THEN NULL WHEN lu1 = lu0 THEN 0.0 ELSE (lu - lu0) / (lu1 - lu0) END AS lumpiness
FROM c, b
