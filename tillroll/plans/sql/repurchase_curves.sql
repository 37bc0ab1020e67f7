-- uses: clean_lines
WITH days AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS d FROM purchases WHERE invoice_ts < TIMESTAMP '2023-12-10'),
waits AS (
  SELECT CASE WHEN d = min(d) OVER (PARTITION BY customer_id) THEN 'first' ELSE 'later' END AS purchase,
         lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS next_d, d
  FROM days
),
lasted AS (SELECT purchase, coalesce(next_d, DATE '2023-12-10') - d AS day, next_d IS NOT NULL AS ended FROM waits),
ends AS (SELECT purchase, day, count(*) AS returned FROM lasted WHERE ended GROUP BY ALL),
risk AS (
  SELECT e.purchase, e.day, e.returned, (SELECT count(*) FROM lasted l WHERE l.purchase = e.purchase AND l.day >= e.day) AS at_risk
  FROM ends e
)
SELECT purchase, CAST(day AS INT) AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY purchase ORDER BY day) AS waiting_share
FROM risk
