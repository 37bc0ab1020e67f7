-- uses: clean_lines
WITH bought AS (
  SELECT customer_id, stock_code, invoice_ts, max(invoice) AS invoice FROM purchases GROUP BY ALL
),
returned AS (SELECT * FROM clean WHERE coalesce(starts_with(invoice, 'C'), false))
SELECT r.invoice, r.stock_code, r.description, r.quantity, r.invoice_ts, r.price, r.customer_id,
       b.invoice AS purchase_invoice, b.invoice_ts AS purchase_ts,
       CAST(floor(date_diff('second', b.invoice_ts, r.invoice_ts) / 86400.0) AS INTEGER) AS days_to_return
FROM returned r ASOF LEFT JOIN bought b
  ON r.customer_id = b.customer_id AND r.stock_code = b.stock_code AND r.invoice_ts >= b.invoice_ts
