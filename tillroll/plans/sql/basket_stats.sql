-- uses: clean_lines
WITH b AS (SELECT invoice, count(DISTINCT description) AS n FROM purchases WHERE description IS NOT NULL GROUP BY invoice)
SELECT CAST(count(*) AS BIGINT) AS baskets, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS single_item,
       avg(CAST(n AS DOUBLE)) AS mean, stddev_samp(CAST(n AS DOUBLE)) AS std, CAST(min(n) AS INTEGER) AS min,
       quantile_cont(CAST(n AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(n AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(n AS DOUBLE), 0.75) AS q75, CAST(max(n) AS INTEGER) AS max
FROM b
