-- uses: clean_lines rfm_tables
SELECT customer_id, recency, frequency, monetary, cluster, cluster_label FROM custseg
