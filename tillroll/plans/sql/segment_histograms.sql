-- uses: clean_lines rfm_tables
WITH vals AS (SELECT cluster_label || '|' || m AS grp, x FROM (SELECT cluster_label, 'recency' AS m, CAST(recency AS DOUBLE) AS x FROM view UNION ALL SELECT cluster_label, 'frequency', CAST(frequency AS DOUBLE) FROM view UNION ALL SELECT cluster_label, 'monetary', CAST(monetary AS DOUBLE) FROM view)),
ranges AS (
  SELECT grp, min(x) AS mn, max(x) AS mx,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN min(x) + 0.5 ELSE max(x) END AS hi
  FROM vals WHERE x IS NOT NULL GROUP BY grp
),
first_guess AS (
  SELECT v.*, r.mn, r.mx, r.lo, r.hi,
         least(greatest(CAST(floor((x - r.lo) * (40.0 / (r.hi - r.lo))) AS BIGINT) + 1, 1), 40) AS b0
  FROM vals v JOIN ranges r USING (grp) WHERE x IS NOT NULL
),
binned AS (
  SELECT grp, CASE WHEN mn = mx THEN 1
              WHEN x < lo + (b0 - 1) * ((hi - lo) / 40) THEN b0 - 1
              WHEN b0 < 40 AND x >= lo + b0 * ((hi - lo) / 40) THEN b0 + 1
              ELSE b0 END AS bin
  FROM first_guess
),
counts AS (SELECT grp, bin, count(*) AS c FROM binned GROUP BY grp, bin),
spine AS (
  SELECT grp, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 40) AS blo,
         CASE WHEN b = 40 THEN hi ELSE lo + b * ((hi - lo) / 40) END AS bhi
  FROM ranges, range(1, 41) AS t(b)
)
SELECT split_part(s.grp, '|', 1) AS cluster_label, split_part(s.grp, '|', 2) AS metric, s.bin, s.blo AS lo, s.bhi AS hi, CAST(coalesce(c.c, 0) AS BIGINT) AS customers
FROM spine s LEFT JOIN counts c ON s.bin = c.bin AND s.grp = c.grp
