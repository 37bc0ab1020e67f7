-- uses: clean_lines rfm_tables
SELECT cluster_label, row_number() OVER (PARTITION BY cluster_label ORDER BY monetary DESC, customer_id) AS rank,
       customer_id, recency, frequency, monetary, rfm_score, segment
FROM view
