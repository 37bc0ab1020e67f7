-- uses: clean_lines
WITH active AS (
  SELECT DISTINCT customer_id, last_day(CAST(invoice_ts AS DATE)) AS month_end FROM purchases WHERE customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month_end) AS cohort_month FROM active GROUP BY customer_id),
counts AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month_end) AS INTEGER) AS month_offset, count(*) AS n
  FROM active a JOIN firsts f USING (customer_id) GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
spine AS (
  SELECT s.cohort_month, s.cohort_size, CAST(o AS INTEGER) AS month_offset
  FROM sizes s, (SELECT max(month_end) AS last FROM active) l,
       range(0, date_diff('month', s.cohort_month, l.last) + 1) AS t(o)
)
SELECT s.cohort_month, s.month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(c.n, 0) AS BIGINT) AS customers,
       100.0 * coalesce(c.n, 0) / s.cohort_size AS retention_pct
FROM spine s LEFT JOIN counts c USING (cohort_month, month_offset)
