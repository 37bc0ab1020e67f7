-- uses: clean_lines basket_tables
SELECT CAST(row_number() OVER (ORDER BY round(lift, 6) DESC, round(confidence, 6) DESC,
                                        array_to_string(antecedent, ', '), array_to_string(consequent, ', ')) AS INTEGER) AS rank,
       antecedent, consequent, support, confidence, lift
FROM rules WHERE lift >= 1.5
