-- uses: clean_lines rfm_tables
SELECT customer_id, recency, frequency, monetary FROM rfm
