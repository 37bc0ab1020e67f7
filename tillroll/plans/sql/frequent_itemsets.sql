-- uses: clean_lines basket_tables
SELECT items, CAST(freq AS BIGINT) AS freq, array_to_string(items, ', ') AS itemset, CAST(len(items) AS INTEGER) AS length
FROM itemsets
