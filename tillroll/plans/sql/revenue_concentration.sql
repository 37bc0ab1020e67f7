-- uses: clean_lines
WITH stats AS (
  SELECT customer_id, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue FROM purchases
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
ranked AS (
  SELECT customer_id, revenue,
         row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS rk,
         count(*) OVER () AS n,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC, customer_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(revenue) OVER () AS DOUBLE) AS cum_share
  FROM stats
)
SELECT CAST(rk AS BIGINT) AS rank, customer_id, revenue, cum_share,
       (SELECT r2.cum_share FROM ranked r2 WHERE r2.rk = floor(r2.n * 0.2) + 1) AS top_share
FROM ranked
