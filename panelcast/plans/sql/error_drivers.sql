WITH {{rows}},
{{price}},
r AS (
  SELECT *, y_pred - y AS e, string_split(unique_id, '_') AS t,
    quantile_cont(abs(y_pred - y), 0.9) OVER (PARTITION BY unique_id, model) AS q
  FROM rows_r
),
f AS (
  SELECT r.*, coalesce(u.p < 0.95 * u.m, false) AS is_promo,
    EXISTS (SELECT 1 FROM calendar_days v WHERE v.date BETWEEN r.ds AND r.ds + 6 AND (v.event_name_1 IS NOT NULL OR v.event_name_2 IS NOT NULL)) AS is_event
  FROM r LEFT JOIN calendar_days c ON c.date = r.ds
  LEFT JOIN usual u ON u.wm_yr_wk = c.wm_yr_wk AND len(t) = 5 AND u.item_id = t[1] || '_' || t[2] || '_' || t[3] AND u.store_id = t[4] || '_' || t[5]
)
SELECT model, t[1] AS cat_id, is_promo, is_event, count(*) AS n, avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error,
  CASE WHEN sum(y) <> 0 THEN sum(abs(e)) / sum(y) END AS wmape, count(*) FILTER (WHERE abs(e) > q + 1e-6) / count(*) AS large_share
FROM f GROUP BY ALL
