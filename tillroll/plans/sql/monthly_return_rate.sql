-- uses: clean_lines
WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT min(date_trunc('month', invoice_ts)) AS lo, max(date_trunc('month', invoice_ts)) AS hi FROM purchases) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
),
per AS (
  SELECT last_day(CAST(invoice_ts AS DATE)) AS month_end,
         sum(revenue) FILTER (WHERE NOT coalesce(starts_with(invoice, 'C'), false)) AS pur,
         sum(revenue) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS ret
  FROM clean GROUP BY 1
),
span AS (
  SELECT min(last_day(CAST(invoice_ts AS DATE))) AS lo, max(last_day(CAST(invoice_ts AS DATE))) AS hi
  FROM clean WHERE coalesce(starts_with(invoice, 'C'), false)
)
SELECT m.month_end,
       CASE WHEN m.month_end BETWEEN s.lo AND s.hi AND coalesce(p.pur, 0) <> 0
            THEN CAST(-coalesce(p.ret, 0) AS DOUBLE) * 100.0 / CAST(p.pur AS DOUBLE) END AS rate_pct
FROM months m LEFT JOIN per p USING (month_end), span s
