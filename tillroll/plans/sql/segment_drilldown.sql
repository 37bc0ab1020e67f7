-- uses: clean_lines rfm_tables
WITH members AS (SELECT * FROM view WHERE cluster_label = 'Champions'),
prod AS (
  SELECT p.description, sum(p.revenue) AS revenue
  FROM purchases p JOIN members m USING (customer_id) WHERE p.description IS NOT NULL GROUP BY 1
),
prank AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, description ASC) AS rk FROM prod)
SELECT 'kpi' AS kind, CAST(NULL AS BIGINT) AS rank, CAST(NULL AS VARCHAR) AS name, CAST(count(*) AS BIGINT) AS n,
       avg(CAST(recency AS DOUBLE)) AS v1, avg(CAST(frequency AS DOUBLE)) AS v2, CAST(avg(monetary) AS DOUBLE) AS v3
FROM members
UNION ALL
SELECT 'product', CAST(rk AS BIGINT), description, CAST(NULL AS BIGINT), CAST(revenue AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM prank WHERE rk <= 15
UNION ALL
SELECT 'customer', CAST(row_number() OVER (ORDER BY monetary DESC, customer_id ASC) AS BIGINT), CAST(customer_id AS VARCHAR),
       CAST(NULL AS BIGINT), CAST(monetary AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM members
