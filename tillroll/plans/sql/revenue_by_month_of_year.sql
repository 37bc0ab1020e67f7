-- uses: clean_lines
SELECT CAST(month(invoice_ts) AS INTEGER) AS month, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
FROM purchases GROUP BY 1
