-- uses: clean_lines rfm_tables
SELECT cluster, value_score, rank, cluster_label FROM named
