-- uses: clean_lines rfm_tables
WITH l AS (SELECT DISTINCT cluster_label FROM view WHERE cluster_label IS NOT NULL),
p AS (SELECT cluster_label, CAST(list_position(['Champions', 'Loyal', 'Potential', 'At Risk', 'Hibernating', 'Lost'], cluster_label) AS INTEGER) AS pos FROM l)
SELECT cluster_label,
       CAST(CASE WHEN pos > 0 THEN pos ELSE 6 + dense_rank() OVER (PARTITION BY pos > 0 ORDER BY cluster_label) END AS INTEGER) AS tier_rank
FROM p
