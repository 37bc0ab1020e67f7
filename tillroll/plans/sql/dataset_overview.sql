SELECT CAST(count(*) AS BIGINT) AS rows,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       CAST(count(DISTINCT invoice) AS BIGINT) AS invoices,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS stock_codes,
       CAST(count(DISTINCT CAST(round(customer_id) AS BIGINT)) AS BIGINT) AS customers,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM invoice_lines
