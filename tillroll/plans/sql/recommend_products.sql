-- uses: clean_lines basket_tables
WITH ranked AS (
  SELECT *, consequent[1] AS product,
         row_number() OVER (ORDER BY round(lift, 6) DESC, round(confidence, 6) DESC,
                            array_to_string(antecedent, ', '), array_to_string(consequent, ', ')) AS rk
  FROM rules
),
owned AS (SELECT customer_id, list(DISTINCT description) AS items FROM purchases WHERE description IS NOT NULL GROUP BY customer_id),
best AS (
  SELECT customer_id, product, min(rk) AS rk
  FROM owned, ranked
  WHERE list_has_all(items, antecedent) AND NOT list_contains(items, product)
  GROUP BY ALL
)
SELECT b.customer_id, CAST(row_number() OVER (PARTITION BY b.customer_id ORDER BY rk) AS INTEGER) AS rank,
       b.product, r.antecedent, r.confidence, r.lift
FROM best b JOIN ranked r USING (rk)
