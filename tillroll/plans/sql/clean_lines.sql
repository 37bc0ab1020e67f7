-- Distinct clean home-country lines with revenue, from invoice_lines and code_exclusions.
conformed AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts,
         CAST(price AS DECIMAL(18,3)) AS price,
         CAST(round(customer_id) AS BIGINT) AS customer_id,
         country
  FROM invoice_lines
),
normalized AS (
  SELECT invoice,
         upper(regexp_replace(stock_code, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS stock_code,
         upper(regexp_replace(description, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS description,
         quantity, invoice_ts, price, customer_id, country
  FROM conformed
),
flagged AS (
  SELECT n.*,
         customer_id IS NOT NULL AS s2,
         coalesce(price > 0, false) AS s3,
         NOT coalesce((SELECT bool_or(CASE WHEN right(upper(e.pattern), 1) = '*'
                                           THEN starts_with(n.stock_code, left(upper(e.pattern), length(e.pattern) - 1))
                                           ELSE n.stock_code = upper(e.pattern) END)
                       FROM code_exclusions e), false) AS s4,
         coalesce(country = 'United Kingdom', false) AS s5
  FROM normalized n
),
clean AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
         CAST(quantity * price AS DECIMAL(28,3)) AS revenue
  FROM flagged
  WHERE s2 AND s3 AND s4 AND s5
),
purchases AS (
  SELECT * FROM clean WHERE NOT coalesce(starts_with(invoice, 'C'), false)
)
