-- uses: clean_lines rfm_tables
WITH per AS (
  SELECT v.cluster_label, p.description, sum(p.revenue) AS revenue
  FROM purchases p JOIN view v USING (customer_id)
  WHERE p.description IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cluster_label ORDER BY revenue DESC, description ASC) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank,
       max(description) FILTER (WHERE cluster_label = 'Champions') AS "Champions",
       max(description) FILTER (WHERE cluster_label = 'Loyal') AS "Loyal",
       max(description) FILTER (WHERE cluster_label = 'Potential') AS "Potential",
       max(description) FILTER (WHERE cluster_label = 'At Risk') AS "At Risk",
       max(description) FILTER (WHERE cluster_label = 'Hibernating') AS "Hibernating",
       max(description) FILTER (WHERE cluster_label = 'Lost') AS "Lost"
FROM ranked WHERE rk <= 10 GROUP BY rk
