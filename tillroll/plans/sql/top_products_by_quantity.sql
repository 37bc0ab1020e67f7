-- uses: clean_lines
WITH per AS (SELECT description, CAST(sum(quantity) AS BIGINT) AS units FROM purchases
             WHERE description IS NOT NULL GROUP BY description),
ranked AS (SELECT *, row_number() OVER (ORDER BY units DESC, description ASC) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank, description, units FROM ranked WHERE rk <= 20
