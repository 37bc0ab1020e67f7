-- uses: clean_lines rfm_tables
SELECT customer_id, f_recency, f_frequency, f_monetary FROM feats
