-- uses: clean_lines
WITH signed AS (SELECT *, coalesce(starts_with(invoice, 'C'), false) AS is_ret FROM clean WHERE description IS NOT NULL),
per AS (
  SELECT description,
         coalesce(sum(quantity) FILTER (WHERE NOT is_ret), 0) AS units_sold,
         -coalesce(sum(quantity) FILTER (WHERE is_ret), 0) AS units_returned,
         coalesce(sum(revenue) FILTER (WHERE NOT is_ret), 0) AS value_sold,
         -coalesce(sum(revenue) FILTER (WHERE is_ret), 0) AS value_returned
  FROM signed GROUP BY description
)
SELECT description, CAST(units_sold AS BIGINT) AS units_sold, CAST(units_returned AS BIGINT) AS units_returned,
       100.0 * units_returned::DOUBLE / units_sold::DOUBLE AS unit_return_pct, value_sold, value_returned,
       CASE WHEN value_sold <> 0 THEN 100.0 * value_returned::DOUBLE / value_sold::DOUBLE END AS value_return_pct
FROM per WHERE units_sold >= 100
