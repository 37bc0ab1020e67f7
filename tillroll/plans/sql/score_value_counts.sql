-- uses: clean_lines rfm_tables
SELECT 'r_score' AS column_name, CAST(r_score AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS customers FROM segs GROUP BY 2
UNION ALL SELECT 'f_score', CAST(f_score AS VARCHAR), CAST(count(*) AS BIGINT) FROM segs GROUP BY 2
UNION ALL SELECT 'm_score', CAST(m_score AS VARCHAR), CAST(count(*) AS BIGINT) FROM segs GROUP BY 2
UNION ALL SELECT 'segment', segment, CAST(count(*) AS BIGINT) FROM segs GROUP BY 2
