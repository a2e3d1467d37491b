WITH {{rows}}, {{fold_totals}}, {{series_metrics}},
p AS (
  SELECT model, CASE WHEN sum(sa) <> 0 THEN sum(sae) / sum(sa) END AS wmape,
    CASE WHEN sum(sa) <> 0 THEN sum(se) / sum(sa) END AS bias, avg(jitter) AS jitter,
    100.0 * sum(wins) / sum(cells) AS beat_rate_pct
  FROM sm GROUP BY model
)
SELECT model, wmape, bias, jitter, beat_rate_pct,
  (SELECT wmape FROM p WHERE model = 'SN52') - wmape AS fva FROM p
