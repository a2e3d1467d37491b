cr_p AS (SELECT unique_id, ds, y, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS pos FROM zf),
cr_d AS (SELECT unique_id, pos, y, pos - coalesce(lag(pos) OVER (PARTITION BY unique_id ORDER BY pos), 0) AS q FROM cr_p WHERE y > 0),
croston AS (
  SELECT unique_id,
    list_reduce(list({'z': y, 'p': CAST(q AS DOUBLE)} ORDER BY pos),
                lambda acc, x: {'z': acc.z + 0.1 * (x.z - acc.z), 'p': acc.p + 0.1 * (x.p - acc.p)}) AS st
  FROM cr_d GROUP BY 1
)
