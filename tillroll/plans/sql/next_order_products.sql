-- uses: clean_lines
WITH orders AS (
  SELECT customer_id, invoice, min(invoice_ts) AS t, list(DISTINCT description) FILTER (WHERE description IS NOT NULL) AS products
  FROM purchases GROUP BY ALL
),
steps AS (
  SELECT * FROM (SELECT products, lead(invoice) OVER w AS next_invoice, lead(products) OVER w AS next_products
                 FROM orders WINDOW w AS (PARTITION BY customer_id ORDER BY t, invoice))
  WHERE next_invoice IS NOT NULL
),
n AS (SELECT count(*) AS n FROM steps),
firsts AS (SELECT unnest(products) AS product, count(*) AS f FROM steps GROUP BY 1),
seconds AS (SELECT unnest(next_products) AS next_product, count(*) AS s FROM steps GROUP BY 1),
pairs AS (
  SELECT product, next_product, count(*) AS steps
  FROM (SELECT product, unnest(next_products) AS next_product FROM (SELECT unnest(products) AS product, next_products FROM steps))
  GROUP BY ALL
)
SELECT product, next_product, steps, steps / n AS support, steps / f AS confidence, (steps / f) / (s / n) AS lift
FROM pairs JOIN firsts USING (product) JOIN seconds USING (next_product), n
WHERE 200 * steps >= n
