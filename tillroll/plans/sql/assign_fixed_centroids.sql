-- uses: clean_lines rfm_tables
SELECT customer_id, cluster, dist2 FROM assigned
