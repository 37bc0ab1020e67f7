-- uses: clean_lines rfm_tables
WITH per AS (
  SELECT v.cluster_label, p.description, sum(p.revenue) AS revenue
  FROM purchases p JOIN view v USING (customer_id)
  WHERE p.description IS NOT NULL GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cluster_label ORDER BY revenue DESC, description ASC) AS rk FROM per)
SELECT cluster_label, CAST(rk AS INTEGER) AS rank, description, CAST(round_even(revenue, 2) AS DECIMAL(38,2)) AS revenue
FROM ranked WHERE rk <= 10
