-- uses: clean_lines basket_tables
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(lift, 6) DESC, round(confidence, 6) DESC,
                                        array_to_string(antecedent, ', '), array_to_string(consequent, ', ')) AS rk
  FROM rules
)
SELECT CAST(rk AS INTEGER) AS rank,
       array_to_string(antecedent, ', ') || ' => ' || array_to_string(consequent, ', ') AS label,
       antecedent, consequent, support, confidence, lift
FROM ranked WHERE rk <= 20
