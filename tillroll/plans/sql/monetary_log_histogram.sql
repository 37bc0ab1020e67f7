-- uses: clean_lines
WITH vals AS (
  SELECT greatest(CAST(sum(revenue) AS DOUBLE), 1.0) AS x FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
),
kept AS (SELECT x, least(greatest(CAST(floor(log10(x) / (6.0 / 49)) AS BIGINT) + 1, 1), 49) AS b0 FROM vals WHERE x <= pow(10.0, 6.0)),
binned AS (
  SELECT CASE WHEN x < (CASE WHEN b0 - 1 >= 49 THEN pow(10.0, 6.0) ELSE pow(10.0, (b0 - 1) * (6.0 / 49)) END) THEN b0 - 1
              WHEN b0 < 49 AND x >= (CASE WHEN b0 >= 49 THEN pow(10.0, 6.0) ELSE pow(10.0, b0 * (6.0 / 49)) END) THEN b0 + 1
              ELSE b0 END AS bin
  FROM kept
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(b AS INTEGER) AS bin, pow(10.0, (b - 1) * (6.0 / 49)) AS lo,
       CASE WHEN b >= 49 THEN pow(10.0, 6.0) ELSE pow(10.0, b * (6.0 / 49)) END AS hi,
       CAST(coalesce(c.c, 0) AS BIGINT) AS customers
FROM range(1, 50) AS t(b) LEFT JOIN counts c ON c.bin = t.b
