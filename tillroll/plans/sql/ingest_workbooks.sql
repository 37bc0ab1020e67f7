WITH texts AS (
  SELECT CAST(c.workbook AS VARCHAR) AS workbook, CAST(c.sheet AS VARCHAR) AS sheet, c.row_num, c.col_num,
         CAST(c.cell_type AS VARCHAR) AS cell_type,
         CASE WHEN c.cell_type = 's' THEN s.text ELSE c.value END AS text
  FROM workbook_cells c
  LEFT JOIN workbook_strings s
    ON c.cell_type = 's' AND CAST(s.workbook AS VARCHAR) = CAST(c.workbook AS VARCHAR)
   AND s.string_idx = TRY_CAST(c.value AS BIGINT)
  WHERE c.row_num >= 2
),
p AS (
  SELECT workbook, sheet, row_num,
         max(text) FILTER (WHERE col_num = 1) AS t1, max(cell_type) FILTER (WHERE col_num = 1) AS y1,
         max(text) FILTER (WHERE col_num = 2) AS t2, max(cell_type) FILTER (WHERE col_num = 2) AS y2,
         max(text) FILTER (WHERE col_num = 3) AS t3, max(cell_type) FILTER (WHERE col_num = 3) AS y3,
         max(text) FILTER (WHERE col_num = 4) AS t4, max(cell_type) FILTER (WHERE col_num = 4) AS y4,
         max(text) FILTER (WHERE col_num = 5) AS t5, max(cell_type) FILTER (WHERE col_num = 5) AS y5,
         max(text) FILTER (WHERE col_num = 6) AS t6, max(cell_type) FILTER (WHERE col_num = 6) AS y6,
         max(text) FILTER (WHERE col_num = 7) AS t7, max(cell_type) FILTER (WHERE col_num = 7) AS y7,
         max(text) FILTER (WHERE col_num = 8) AS t8, max(cell_type) FILTER (WHERE col_num = 8) AS y8
  FROM texts GROUP BY workbook, sheet, row_num
)
SELECT workbook, sheet, CAST(row_num AS BIGINT) AS row_num,
       CASE WHEN y1 = 'n' THEN (CASE WHEN regexp_matches(t1, '^-?[0-9]+$') THEN t1 ELSE CAST(CAST(round(TRY_CAST(t1 AS DOUBLE)) AS HUGEINT) AS VARCHAR) END) ELSE t1 END AS invoice,
       CASE WHEN y2 = 'n' THEN (CASE WHEN regexp_matches(t2, '^-?[0-9]+$') THEN t2 ELSE CAST(CAST(round(TRY_CAST(t2 AS DOUBLE)) AS HUGEINT) AS VARCHAR) END) ELSE t2 END AS stock_code,
       t3 AS description,
       CAST(round(TRY_CAST(t4 AS DOUBLE)) AS BIGINT) AS quantity,
       CASE WHEN y5 = 'n' THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(t5 AS DOUBLE) * 86400) AS BIGINT))
            ELSE TRY_CAST(t5 AS TIMESTAMP) END AS invoice_ts,
       CAST(TRY_CAST(t6 AS DOUBLE) AS DECIMAL(18,3)) AS price,
       CAST(round(TRY_CAST(t7 AS DOUBLE)) AS BIGINT) AS customer_id,
       t8 AS country
FROM p
