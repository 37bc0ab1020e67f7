-- uses: clean_lines
WITH per AS (
  SELECT country, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity * price) AS DECIMAL(38,3)) AS revenue
  FROM conformed GROUP BY country
),
shared AS (
  SELECT *, round_even(CAST(revenue AS DOUBLE) * 100.0 / CAST(sum(revenue) OVER () AS DOUBLE), 2) AS revenue_pct,
         row_number() OVER (ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST) AS rk
  FROM per
)
SELECT CAST(rk AS INTEGER) AS rank, country, lines, revenue, revenue_pct FROM shared WHERE rk <= 10
