-- uses: clean_lines
WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT min(date_trunc('month', invoice_ts)) AS lo, max(date_trunc('month', invoice_ts)) AS hi FROM purchases) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
),
per AS (
  SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end, sum(revenue) AS revenue, count(DISTINCT invoice) AS orders
  FROM purchases GROUP BY 1
)
SELECT m.month_end, CAST(coalesce(p.revenue, 0) AS DECIMAL(38,3)) AS revenue, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders
FROM months m LEFT JOIN per p USING (month_end)
