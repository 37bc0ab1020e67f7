-- uses: clean_lines rfm_tables
SELECT cluster_label, avg(r_score) AS r_mean, avg(f_score) AS f_mean, avg(m_score) AS m_mean FROM view GROUP BY cluster_label
