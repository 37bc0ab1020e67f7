-- uses: clean_lines rfm_tables
WITH l AS (SELECT DISTINCT cluster_label FROM view),
s AS (SELECT * FROM (VALUES ('Champions'), ('Loyal'), ('At Risk'), ('Hibernating'), ('Lost')) AS t(segment)),
c AS (SELECT cluster_label, segment, count(*) AS n FROM view GROUP BY 1, 2),
f AS (SELECT l.cluster_label, s.segment, CAST(coalesce(c.n, 0) AS BIGINT) AS customers
      FROM l CROSS JOIN s LEFT JOIN c ON c.cluster_label = l.cluster_label AND c.segment = s.segment)
SELECT cluster_label, segment, customers, 100.0 * customers / sum(customers) OVER (PARTITION BY cluster_label) AS row_pct FROM f
