-- uses: clean_lines
WITH allc AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
         CAST(quantity * price AS DECIMAL(28,3)) AS revenue
  FROM flagged WHERE s2 AND s3 AND s4
),
act_2023 AS (
  SELECT country, customer_id,
         max(invoice_ts) FILTER (WHERE NOT is_ret) AS last_ts,
         count(DISTINCT invoice) FILTER (WHERE NOT is_ret) AS frequency,
         sum(revenue) AS monetary
  FROM (SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_ret FROM allc)
  WHERE customer_id IS NOT NULL GROUP BY country, customer_id
),
rfm_2023 AS (
  SELECT country, customer_id,
         CAST(floor(date_diff('second', last_ts, TIMESTAMP '2023-12-10 00:00:00') / 86400.0) AS INTEGER) AS recency,
         CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,3)) AS monetary
  FROM act_2023 WHERE frequency > 0
),
pos_2023 AS (
  SELECT *, count(*) OVER (PARTITION BY country ) AS n,
         row_number() OVER (PARTITION BY country ORDER BY recency, customer_id) AS pr,
         row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) AS pf,
         row_number() OVER (PARTITION BY country ORDER BY monetary, customer_id) AS pm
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
SELECT country, customer_id, recency, frequency, monetary, r_score, f_score, m_score, segment FROM seg_2023
