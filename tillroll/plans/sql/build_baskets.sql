-- uses: clean_lines
SELECT invoice, list_sort(list(DISTINCT description)) AS items, CAST(count(DISTINCT description) AS INTEGER) AS n_items
FROM purchases WHERE description IS NOT NULL GROUP BY invoice
