-- uses: clean_lines
WITH sizes AS (
  SELECT invoice, CAST(count(DISTINCT stock_code) AS DOUBLE) AS lines, CAST(sum(quantity) AS DOUBLE) AS items
  FROM purchases GROUP BY invoice
),
s AS (
  SELECT count(lines) AS c1, avg(lines) AS a1, stddev_samp(lines) AS d1, min(lines) AS mn1,
         quantile_cont(lines, 0.25) AS q1a, quantile_cont(lines, 0.5) AS q1b, quantile_cont(lines, 0.75) AS q1c, max(lines) AS mx1,
         count(items) AS c2, avg(items) AS a2, stddev_samp(items) AS d2, min(items) AS mn2,
         quantile_cont(items, 0.25) AS q2a, quantile_cont(items, 0.5) AS q2b, quantile_cont(items, 0.75) AS q2c, max(items) AS mx2
  FROM sizes
)
SELECT 'count' AS stat, CAST(c1 AS DOUBLE) AS lines, CAST(c2 AS DOUBLE) AS items FROM s
UNION ALL SELECT 'mean', a1, a2 FROM s
UNION ALL SELECT 'std', d1, d2 FROM s
UNION ALL SELECT 'min', mn1, mn2 FROM s
UNION ALL SELECT '25%', q1a, q2a FROM s
UNION ALL SELECT '50%', q1b, q2b FROM s
UNION ALL SELECT '75%', q1c, q2c FROM s
UNION ALL SELECT 'max', mx1, mx2 FROM s
