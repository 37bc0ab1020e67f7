-- uses: clean_lines
WITH vals AS (SELECT least(CAST(count(DISTINCT stock_code) AS DOUBLE), 100.0) AS x FROM purchases GROUP BY invoice),
ranges AS (
  SELECT min(x) AS mn, max(x) AS mx,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS hi
  FROM vals WHERE x IS NOT NULL 
),
first_guess AS (
  SELECT v.*, r.mn, r.mx, r.lo, r.hi,
         least(greatest(CAST(floor((x - r.lo) * (50.0 / (r.hi - r.lo))) AS BIGINT) + 1, 1), 50) AS b0
  FROM vals v JOIN ranges r ON true WHERE x IS NOT NULL
),
binned AS (
  SELECT CASE WHEN mn = mx THEN 1
              WHEN x < lo + (b0 - 1) * ((hi - lo) / 50) THEN b0 - 1
              WHEN b0 < 50 AND x >= lo + b0 * ((hi - lo) / 50) THEN b0 + 1
              ELSE b0 END AS bin
  FROM first_guess
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
spine AS (
  SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 50) AS blo,
         CASE WHEN b = 50 THEN hi ELSE lo + b * ((hi - lo) / 50) END AS bhi
  FROM ranges, range(1, 51) AS t(b)
)
SELECT s.bin, s.blo AS lo, s.bhi AS hi, CAST(coalesce(c.c, 0) AS BIGINT) AS invoices
FROM spine s LEFT JOIN counts c ON s.bin = c.bin
