price AS (SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS p FROM shelf_prices WHERE sell_price IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT *, median(p) OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS m FROM price
)
