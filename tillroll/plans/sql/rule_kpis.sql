-- uses: clean_lines basket_tables
SELECT CAST(count(*) AS BIGINT) AS rules, max(lift) AS max_lift, max(confidence) AS max_confidence
FROM rules WHERE lift >= 1.5
