WITH flagged AS (
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, sheet,
         CASE WHEN invoice IS NULL OR stock_code IS NULL OR quantity IS NULL OR invoice_ts IS NULL
                   OR price IS NULL OR country IS NULL THEN 'null_field'
              WHEN NOT regexp_matches(invoice, '^[CA]?[0-9]+$') THEN 'bad_invoice'
              WHEN customer_id IS NOT NULL AND (isnan(customer_id) OR customer_id <> floor(customer_id)) THEN 'bad_customer'
              WHEN isnan(price) OR abs(price - round(price, 3)) > 1e-9 THEN 'bad_price'
              WHEN length(regexp_replace(stock_code, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 THEN 'empty_code'
         END AS reason
  FROM invoice_lines
)
SELECT CAST(invoice AS VARCHAR) AS invoice, CAST(stock_code AS VARCHAR) AS stock_code, CAST(description AS VARCHAR) AS description,
       quantity, invoice_ts, price, customer_id, CAST(country AS VARCHAR) AS country, CAST(sheet AS VARCHAR) AS sheet, reason
FROM flagged WHERE reason IS NOT NULL
