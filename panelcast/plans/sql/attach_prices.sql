WITH {{clean}},
p AS (SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price FROM shelf_prices GROUP BY 1, 2, 3)
SELECT c.unique_id, c.ds, c.y, CAST(k.wm_yr_wk AS INTEGER) AS wm_yr_wk, p.sell_price
FROM clean c LEFT JOIN calendar_days k ON k.date = c.ds
LEFT JOIN p ON p.store_id = c.store_id AND p.item_id = c.item_id AND p.wm_yr_wk = k.wm_yr_wk
