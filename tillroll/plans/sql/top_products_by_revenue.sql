-- uses: clean_lines
WITH per AS (SELECT description, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue FROM purchases
             WHERE description IS NOT NULL GROUP BY description),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, description ASC) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank, description, revenue FROM ranked WHERE rk <= 20
