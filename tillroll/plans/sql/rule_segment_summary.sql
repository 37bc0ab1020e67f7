-- uses: clean_lines rfm_tables
SELECT segment, CAST(list_position(['Champions', 'Loyal', 'Potential', 'At Risk', 'Hibernating', 'Lost'], segment) AS INTEGER) AS tier_rank, CAST(count(*) AS BIGINT) AS customers,
       100.0 * count(*) / sum(count(*)) OVER () AS customer_pct,
       avg(CAST(recency AS DOUBLE)) AS recency_mean, avg(CAST(frequency AS DOUBLE)) AS frequency_mean,
       CAST(avg(monetary) AS DOUBLE) AS monetary_mean, quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS monetary_median,
       CAST(sum(monetary) AS DECIMAL(38,3)) AS revenue_total,
       CAST(sum(monetary) AS DOUBLE) * 100.0 / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS revenue_pct
FROM segs GROUP BY segment
