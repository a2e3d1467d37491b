hz AS (SELECT CAST(unnest(range(1, 14)) AS INTEGER) AS h)
