-- uses: clean_lines basket_tables
SELECT antecedent, consequent, support, confidence, lift FROM rules
