-- uses: clean_lines
SELECT invoice, CAST(count(DISTINCT stock_code) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS items
FROM purchases GROUP BY invoice
