WITH counts AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE invoice IS NULL) AS invoice,
         count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
         count(*) FILTER (WHERE description IS NULL) AS description,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity,
         count(*) FILTER (WHERE invoice_ts IS NULL) AS invoice_ts,
         count(*) FILTER (WHERE price IS NULL) AS price,
         count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE country IS NULL) AS country
  FROM invoice_lines
)
SELECT 'invoice' AS column_name, CAST(invoice AS BIGINT) AS nulls, round_even(100.0 * invoice / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'stock_code' AS column_name, CAST(stock_code AS BIGINT) AS nulls, round_even(100.0 * stock_code / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'description' AS column_name, CAST(description AS BIGINT) AS nulls, round_even(100.0 * description / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'quantity' AS column_name, CAST(quantity AS BIGINT) AS nulls, round_even(100.0 * quantity / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'invoice_ts' AS column_name, CAST(invoice_ts AS BIGINT) AS nulls, round_even(100.0 * invoice_ts / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'price' AS column_name, CAST(price AS BIGINT) AS nulls, round_even(100.0 * price / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS nulls, round_even(100.0 * customer_id / total, 2) AS null_pct FROM counts
UNION ALL
SELECT 'country' AS column_name, CAST(country AS BIGINT) AS nulls, round_even(100.0 * country / total, 2) AS null_pct FROM counts
