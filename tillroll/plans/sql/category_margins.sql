-- uses: clean_lines
WITH dated AS (SELECT stock_code, valid_from, CAST(max(unit_cost) AS DECIMAL(18,3)) AS unit_cost FROM unit_costs GROUP BY ALL),
costed AS (
  SELECT last_day(CAST(c.invoice_ts AS DATE)) AS month_end, r.department, r.category, c.revenue, c.quantity,
         (SELECT arg_max(u.unit_cost, u.valid_from) FROM dated u WHERE u.stock_code = c.stock_code AND u.valid_from <= c.invoice_ts) AS unit_cost
  FROM clean c LEFT JOIN product_ranges r ON r.stock_code = c.stock_code
),
groups AS (
  SELECT 'category' AS level, month_end, department, category, revenue, quantity, unit_cost FROM costed
  UNION ALL SELECT 'department', month_end, department, NULL, revenue, quantity, unit_cost FROM costed
  UNION ALL SELECT 'all', month_end, NULL, NULL, revenue, quantity, unit_cost FROM costed
),
sums AS (
  SELECT level, month_end, department, category,
         coalesce(sum(revenue) FILTER (WHERE unit_cost IS NOT NULL), 0) AS revenue,
         coalesce(sum(quantity * unit_cost), 0) AS cost,
         coalesce(sum(revenue) FILTER (WHERE unit_cost IS NULL), 0) AS uncosted_revenue
  FROM groups GROUP BY ALL
)
SELECT level, month_end, department, category, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN 100.0 * (revenue - cost)::DOUBLE / revenue::DOUBLE END AS margin_pct, uncosted_revenue
FROM sums
