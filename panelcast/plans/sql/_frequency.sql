fq_dates AS (SELECT DISTINCT ds FROM fq_input WHERE ds IS NOT NULL),
fq_steps AS (SELECT datediff('day', lag(ds) OVER (ORDER BY ds), ds) AS step FROM fq_dates),
fq_counts AS (SELECT step, count(*) AS n FROM fq_steps WHERE step IS NOT NULL GROUP BY 1),
fq AS (SELECT (SELECT step FROM fq_counts ORDER BY n DESC, step LIMIT 1) AS step_days)
