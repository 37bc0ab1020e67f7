-- uses: clean_lines
WITH early AS (SELECT * FROM clean WHERE invoice_ts < TIMESTAMP '2022-12-10 00:00:00'),
act_2022 AS (
  SELECT customer_id,
         max(invoice_ts) FILTER (WHERE NOT is_ret) AS last_ts,
         count(DISTINCT invoice) FILTER (WHERE NOT is_ret) AS frequency,
         sum(revenue) AS monetary
  FROM (SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_ret FROM early)
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rfm_2022 AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', last_ts, TIMESTAMP '2022-12-10 00:00:00') / 86400.0) AS INTEGER) AS recency,
         CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,3)) AS monetary
  FROM act_2022 WHERE frequency > 0
),
pos_2022 AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, customer_id) AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) AS pf,
         row_number() OVER (ORDER BY monetary, customer_id) AS pm
  FROM rfm_2022
),
sc_2022 AS (
  SELECT *,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM pos_2022
),
seg_2022 AS (
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                 WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
                 WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                 WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
                 ELSE 'Hibernating' END AS segment
  FROM sc_2022
),
act_2023 AS (
  SELECT customer_id,
         max(invoice_ts) FILTER (WHERE NOT is_ret) AS last_ts,
         count(DISTINCT invoice) FILTER (WHERE NOT is_ret) AS frequency,
         sum(revenue) AS monetary
  FROM (SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_ret FROM clean)
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rfm_2023 AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', last_ts, TIMESTAMP '2023-12-10 00:00:00') / 86400.0) AS INTEGER) AS recency,
         CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,3)) AS monetary
  FROM act_2023 WHERE frequency > 0
),
pos_2023 AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, customer_id) AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) AS pf,
         row_number() OVER (ORDER BY monetary, customer_id) AS pm
  FROM rfm_2023
),
sc_2023 AS (
  SELECT *,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM pos_2023
),
seg_2023 AS (
  SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                 WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
                 WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                 WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
                 ELSE 'Hibernating' END AS segment
  FROM sc_2023
)
SELECT coalesce(b.segment, 'New') AS segment_before, a.segment AS segment_after, CAST(count(*) AS BIGINT) AS customers
FROM seg_2023 a LEFT JOIN seg_2022 b USING (customer_id)
GROUP BY 1, 2
