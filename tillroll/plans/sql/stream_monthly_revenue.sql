-- uses: clean_lines
SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
       CAST(count(DISTINCT invoice) AS BIGINT) AS orders
FROM purchases GROUP BY 1
