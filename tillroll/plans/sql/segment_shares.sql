-- uses: clean_lines rfm_tables
WITH s AS (
  SELECT cluster_label, 100.0 * count(*) / sum(count(*)) OVER () AS customer_pct,
         CAST(sum(monetary) AS DOUBLE) * 100.0 / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS revenue_pct
  FROM custseg GROUP BY cluster_label
)
SELECT cluster_label, '% of customers' AS measure, customer_pct AS value FROM s
UNION ALL SELECT cluster_label, '% of revenue', revenue_pct FROM s
