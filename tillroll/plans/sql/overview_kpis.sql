-- uses: clean_lines rfm_tables basket_tables
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(sum(monetary) AS DECIMAL(38,3)) AS revenue,
       CAST(sum(monetary) AS DOUBLE) / count(*) AS revenue_per_customer,
       CAST(count(DISTINCT cluster_label) AS BIGINT) AS segments,
       CAST((SELECT count(*) FROM rules) AS BIGINT) AS rules
FROM view
