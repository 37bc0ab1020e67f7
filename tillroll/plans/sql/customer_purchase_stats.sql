-- uses: clean_lines
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS invoices, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
