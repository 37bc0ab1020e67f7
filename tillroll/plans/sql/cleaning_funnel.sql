-- uses: clean_lines
WITH steps AS (
  SELECT 1 AS step, 'raw' AS step_name, (SELECT count(*) FROM flagged) AS rows
  UNION ALL SELECT 2, 'customer known', (SELECT count(*) FROM flagged WHERE s2)
  UNION ALL SELECT 3, 'price > 0', (SELECT count(*) FROM flagged WHERE s2 AND s3)
  UNION ALL SELECT 4, 'stock code not excluded', (SELECT count(*) FROM flagged WHERE s2 AND s3 AND s4)
  UNION ALL SELECT 5, 'country matches', (SELECT count(*) FROM flagged WHERE s2 AND s3 AND s4 AND s5)
  UNION ALL SELECT 6, 'deduplicated', (SELECT count(*) FROM clean)
)
SELECT CAST(step AS INTEGER) AS step, step_name, CAST(rows AS BIGINT) AS rows,
       round_even(100.0 * rows / (SELECT count(*) FROM flagged), 1) AS pct_of_raw
FROM steps
