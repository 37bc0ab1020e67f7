-- uses: clean_lines rfm_tables
WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT min(date_trunc('month', invoice_ts)) AS lo, max(date_trunc('month', invoice_ts)) AS hi FROM purchases) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
),
labelled AS (SELECT p.*, s.segment FROM purchases p JOIN segs s USING (customer_id)),
per AS (SELECT segment, last_day(CAST(invoice_ts AS DATE)) AS month_end, sum(revenue) AS revenue, count(DISTINCT invoice) AS orders
        FROM labelled GROUP BY 1, 2),
present AS (SELECT DISTINCT segment FROM segs)
SELECT s.segment, m.month_end, CAST(coalesce(p.revenue, 0) AS DECIMAL(38,3)) AS revenue, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders
FROM present s CROSS JOIN months m LEFT JOIN per p ON p.segment = s.segment AND p.month_end = m.month_end
