-- uses: clean_lines rfm_tables
WITH vals AS (SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS x FROM rfm UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM rfm),
ranges AS (
  SELECT metric, min(x) AS mn, max(x) AS mx,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS hi
  FROM vals WHERE x IS NOT NULL GROUP BY metric
),
first_guess AS (
  SELECT v.*, r.mn, r.mx, r.lo, r.hi,
         least(greatest(CAST(floor((x - r.lo) * (60.0 / (r.hi - r.lo))) AS BIGINT) + 1, 1), 60) AS b0
  FROM vals v JOIN ranges r USING (metric) WHERE x IS NOT NULL
),
binned AS (
  SELECT metric, CASE WHEN mn = mx THEN 1
              WHEN x < lo + (b0 - 1) * ((hi - lo) / 60) THEN b0 - 1
              WHEN b0 < 60 AND x >= lo + b0 * ((hi - lo) / 60) THEN b0 + 1
              ELSE b0 END AS bin
  FROM first_guess
),
counts AS (SELECT metric, bin, count(*) AS c FROM binned GROUP BY metric, bin),
spine AS (
  SELECT metric, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 60) AS blo,
         CASE WHEN b = 60 THEN hi ELSE lo + b * ((hi - lo) / 60) END AS bhi
  FROM ranges, range(1, 61) AS t(b)
)
SELECT s.metric, s.bin, s.blo AS lo, s.bhi AS hi, CAST(coalesce(c.c, 0) AS BIGINT) AS customers
FROM spine s LEFT JOIN counts c ON s.bin = c.bin AND s.metric = c.metric
