SELECT CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS nonpositive_quantity,
       CAST(count(*) FILTER (WHERE CAST(price AS DECIMAL(18,3)) <= 0) AS BIGINT) AS nonpositive_price,
       CAST(count(*) FILTER (WHERE coalesce(starts_with(invoice, 'C'), false)) AS BIGINT) AS return_lines
FROM invoice_lines
