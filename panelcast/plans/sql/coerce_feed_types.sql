WITH t AS (
  SELECT record_id, trim(business_date) AS bd, trim(units) AS u FROM pos_feed
), p AS (
  SELECT record_id,
    CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(bd, '%Y-%m-%d') AS DATE) END AS ds,
    (u IS NULL OR u = '' OR lower(u) = 'nan') AS missing,
    CASE WHEN regexp_full_match(u, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(u AS DOUBLE) END AS num
  FROM t
)
SELECT record_id, ds,
  CASE WHEN NOT missing AND isfinite(num) THEN num END AS units_num,
  ds IS NULL AS bad_date,
  (NOT missing AND NOT coalesce(isfinite(num), false)) AS bad_units
FROM p
