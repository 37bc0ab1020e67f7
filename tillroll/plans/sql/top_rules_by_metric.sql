-- uses: clean_lines basket_tables
WITH measured AS (
  SELECT m.metric, rules.*, CASE m.metric WHEN 'support' THEN support WHEN 'confidence' THEN confidence ELSE lift END AS value
  FROM rules, (VALUES ('support'), ('confidence'), ('lift')) m(metric)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY round(value, 6) DESC, round(lift, 6) DESC, round(confidence, 6) DESC,
                               array_to_string(antecedent, ', '), array_to_string(consequent, ', ')) AS rk
  FROM measured
)
SELECT metric, CAST(rk AS INTEGER) AS rank,
       array_to_string(antecedent, ', ') || ' => ' || array_to_string(consequent, ', ') AS label,
       antecedent, consequent, support, confidence, lift
FROM ranked WHERE rk <= 20
