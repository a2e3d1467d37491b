t AS (
  SELECT record_id, item_id, received_at, upper(trim(store_id)) AS store, trim(business_date) AS bd, trim(units) AS u
  FROM pos_feed
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(bd, '%Y-%m-%d') AS DATE) END AS ds,
    (u = '' OR lower(u) = 'nan') AS missing,
    CASE WHEN regexp_full_match(u, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(u AS DOUBLE) END AS num
  FROM t
), valid AS (
  SELECT item_id || '_' || store AS unique_id, ds, received_at, record_id, CASE WHEN missing THEN NULL ELSE num END AS units
  FROM p
  WHERE item_id IS NOT NULL AND ds IS NOT NULL AND (missing OR (isfinite(num) AND num >= 0))
), best AS (
  SELECT unique_id, ds, arg_max({'v': units}, (received_at, coalesce(units, '-inf'::DOUBLE), record_id)).v AS y
  FROM valid GROUP BY 1, 2
)
