-- Customer tables over clean lines: RFM, quintile scores, rule segments, features, fixed-centroid segments.
activity AS (
  SELECT customer_id,
         max(invoice_ts) FILTER (WHERE NOT is_ret) AS last_ts,
         count(DISTINCT invoice) FILTER (WHERE NOT is_ret) AS frequency,
         sum(revenue) AS monetary
  FROM (SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_ret FROM clean)
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
),
rfm AS (
  SELECT customer_id,
         CAST(floor(date_diff('second', last_ts, TIMESTAMP '2023-12-10 00:00:00') / 86400.0) AS INTEGER) AS recency,
         CAST(frequency AS BIGINT) AS frequency,
         CAST(monetary AS DECIMAL(38,3)) AS monetary
  FROM activity WHERE frequency > 0
),
positions AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency, customer_id) AS pr,
         row_number() OVER (ORDER BY frequency, customer_id) AS pf,
         row_number() OVER (ORDER BY monetary, customer_id) AS pm
  FROM rfm
),
scored AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pf - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (pm - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM positions
),
segs AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
              WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
              WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
              ELSE 'Hibernating' END AS segment
  FROM scored
),
logged AS (
  SELECT customer_id,
         sign(recency) * ln(1 + abs(recency)) AS lr,
         sign(frequency) * ln(1 + abs(frequency)) AS lf,
         sign(CAST(monetary AS DOUBLE)) * ln(1 + abs(CAST(monetary AS DOUBLE))) AS lm
  FROM rfm
),
fit AS (
  SELECT avg(lr) AS cr, avg(lf) AS cf, avg(lm) AS cm,
         CASE WHEN stddev_pop(lr) > 0 THEN stddev_pop(lr) ELSE 1 END AS sr,
         CASE WHEN stddev_pop(lf) > 0 THEN stddev_pop(lf) ELSE 1 END AS sf,
         CASE WHEN stddev_pop(lm) > 0 THEN stddev_pop(lm) ELSE 1 END AS sm
  FROM logged
),
feats AS (
  SELECT customer_id, (lr - cr) / sr AS f_recency, (lf - cf) / sf AS f_frequency, (lm - cm) / sm AS f_monetary
  FROM logged, fit
),
distances AS (
  SELECT customer_id, f_recency, f_frequency, f_monetary,
         (f_recency - 1) ** 2 + (f_frequency + 1) ** 2 + (f_monetary - 0) ** 2 AS d0,
         (f_recency + 1) ** 2 + (f_frequency - 0) ** 2 + (f_monetary - 0.3) ** 2 AS d1,
         (f_recency - 0) ** 2 + (f_frequency - 1) ** 2 + (f_monetary - 0.3) ** 2 AS d2,
         (f_recency - 0) ** 2 + (f_frequency + 0.5) ** 2 + (f_monetary + 3) ** 2 AS d3
  FROM feats
),
assigned AS (
  SELECT customer_id, f_recency, f_frequency, f_monetary,
         CAST(CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0
                   WHEN d1 <= d2 AND d1 <= d3 THEN 1
                   WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER) AS cluster,
         least(d0, d1, d2, d3) AS dist2
  FROM distances
),
profile AS (
  SELECT a.cluster, CAST(count(*) AS BIGINT) AS customers,
         avg(CAST(r.recency AS DOUBLE)) AS recency_mean,
         avg(CAST(r.frequency AS DOUBLE)) AS frequency_mean,
         CAST(avg(r.monetary) AS DOUBLE) AS monetary_mean
  FROM rfm r JOIN assigned a USING (customer_id)
  GROUP BY a.cluster
),
valued AS (
  SELECT cluster, customers, recency_mean, frequency_mean, monetary_mean,
         - CASE WHEN stddev_pop(recency_mean) OVER () > 0 THEN (recency_mean - avg(recency_mean) OVER ()) / stddev_pop(recency_mean) OVER () ELSE 0 END
         + CASE WHEN stddev_pop(frequency_mean) OVER () > 0 THEN (frequency_mean - avg(frequency_mean) OVER ()) / stddev_pop(frequency_mean) OVER () ELSE 0 END
         + CASE WHEN stddev_pop(monetary_mean) OVER () > 0 THEN (monetary_mean - avg(monetary_mean) OVER ()) / stddev_pop(monetary_mean) OVER () ELSE 0 END AS value_score
  FROM profile
),
labels AS (
  SELECT cluster, value_score,
         CAST(row_number() OVER (ORDER BY value_score DESC, cluster) AS INTEGER) AS rank
  FROM valued
),
named AS (
  SELECT cluster, value_score, rank,
         coalesce(list_extract(['Champions', 'Loyal', 'Potential', 'At Risk', 'Hibernating', 'Lost'], rank),
                  'Segment ' || CAST(rank AS VARCHAR)) AS cluster_label
  FROM labels
),
custseg AS (
  SELECT r.customer_id, r.recency, r.frequency, r.monetary, a.cluster, n.cluster_label
  FROM rfm r JOIN assigned a USING (customer_id) JOIN named n USING (cluster)
),
view AS (
  SELECT c.*, s.r_score, s.f_score, s.m_score, s.rfm_score, s.segment
  FROM custseg c LEFT JOIN segs s USING (customer_id)
)
