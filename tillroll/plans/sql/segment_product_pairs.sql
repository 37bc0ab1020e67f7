-- uses: clean_lines rfm_tables
WITH bought AS (
  SELECT DISTINCT s.segment, p.invoice, p.description AS item
  FROM purchases p JOIN segs s USING (customer_id) WHERE p.description IS NOT NULL
),
total AS (SELECT segment, count(DISTINCT invoice) AS n FROM bought GROUP BY segment),
single AS (SELECT segment, item, count(*) AS c FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.segment, a.item AS item_a, b.item AS item_b, count(*) AS baskets
  FROM bought a JOIN bought b ON a.segment = b.segment AND a.invoice = b.invoice AND a.item < b.item
  GROUP BY ALL
)
SELECT p.segment, item_a, item_b, baskets, baskets / n AS support, baskets / a.c AS confidence_ab,
       baskets / b.c AS confidence_ba, (baskets / a.c) / (b.c / n) AS lift
FROM pairs p JOIN total USING (segment)
JOIN single a ON a.segment = p.segment AND a.item = item_a
JOIN single b ON b.segment = p.segment AND b.item = item_b
WHERE baskets * 50 >= n
