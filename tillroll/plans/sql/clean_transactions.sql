-- uses: clean_lines
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, revenue FROM clean
