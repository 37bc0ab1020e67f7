-- uses: clean_lines rfm_tables
SELECT cluster, customers, recency_mean, frequency_mean, monetary_mean FROM profile
