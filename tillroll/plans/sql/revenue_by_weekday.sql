-- uses: clean_lines
WITH days AS (
  SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                        (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) AS t(dow, day_name)
),
per AS (SELECT isodow(invoice_ts) - 1 AS dow, sum(revenue) AS revenue FROM purchases GROUP BY 1)
SELECT CAST(d.dow AS INTEGER) AS dow, d.day_name, CAST(p.revenue AS DECIMAL(38,3)) AS revenue
FROM days d LEFT JOIN per p USING (dow)
