WITH {{clean}}, {{weekly}}, {{filled}}, {{abc}}, {{rows}},
p AS (SELECT *, string_split(unique_id, '_') AS t, date_diff('day', cutoff, ds) / 7.0 AS step FROM rows_r),
s AS (
  SELECT 'dept' AS level, t[1] || '_' || t[2] AS segment, model, cutoff, y, y_pred FROM p WHERE len(t) = 5 AND step BETWEEN 5 AND 13
  UNION ALL SELECT 'state', t[4], model, cutoff, y, y_pred FROM p WHERE len(t) = 5 AND step BETWEEN 5 AND 13
  UNION ALL SELECT 'abc', abc_class, model, cutoff, y, y_pred FROM p JOIN abc USING (unique_id)
),
f AS (SELECT level, segment, model, cutoff, sum(y) AS A, sum(y_pred) - sum(y) AS e FROM s GROUP BY 1, 2, 3, 4),
m AS (
  SELECT level, segment, model, CASE WHEN sum(A) <> 0 THEN sum(abs(e)) / sum(A) END AS wmape,
    CASE WHEN sum(A) <> 0 THEN sum(e) / sum(A) END AS bias,
    CASE WHEN count(*) FILTER (WHERE A = 0 AND e <> 0) = 0
         THEN stddev_samp(abs(e) / nullif(A, 0)) FILTER (WHERE A <> 0) END AS jitter
  FROM f GROUP BY 1, 2, 3
)
SELECT m.*, a.wmape - m.wmape AS fva
FROM m LEFT JOIN m a ON a.level = m.level AND a.segment = m.segment AND a.model = 'SN52'
