-- uses: clean_lines
WITH t AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(starts_with(invoice, 'C'), false)) AS purchase_lines,
         count(*) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS return_lines,
         CAST(coalesce(sum(revenue) FILTER (WHERE NOT coalesce(starts_with(invoice, 'C'), false)), 0) AS DECIMAL(38,3)) AS purchase_value,
         CAST(-coalesce(sum(revenue) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)), 0) AS DECIMAL(38,3)) AS return_value,
         count(*) AS total
  FROM clean
)
SELECT CAST(purchase_lines AS BIGINT) AS purchase_lines, CAST(return_lines AS BIGINT) AS return_lines,
       purchase_value, return_value,
       100.0 * return_lines / total AS return_line_pct,
       CASE WHEN purchase_value <> 0 THEN CAST(return_value AS DOUBLE) * 100.0 / CAST(purchase_value AS DOUBLE) END AS return_value_pct
FROM t
