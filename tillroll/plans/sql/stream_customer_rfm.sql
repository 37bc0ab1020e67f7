-- uses: clean_lines rfm_tables
SELECT customer_id, last_ts AS last_purchase_ts, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,3)) AS monetary
FROM activity WHERE frequency > 0
