-- uses: clean_lines rfm_tables
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment FROM segs
