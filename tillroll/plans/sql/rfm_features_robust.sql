-- uses: clean_lines rfm_tables
WITH q AS (
  SELECT quantile_cont(lr, 0.5) AS mr, quantile_cont(lr, 0.75) - quantile_cont(lr, 0.25) AS ir,
         quantile_cont(lf, 0.5) AS mf, quantile_cont(lf, 0.75) - quantile_cont(lf, 0.25) AS i_f,
         quantile_cont(lm, 0.5) AS mm, quantile_cont(lm, 0.75) - quantile_cont(lm, 0.25) AS im
  FROM logged
)
SELECT customer_id,
       (lr - mr) / CASE WHEN ir > 0 THEN ir ELSE 1 END AS f_recency,
       (lf - mf) / CASE WHEN i_f > 0 THEN i_f ELSE 1 END AS f_frequency,
       (lm - mm) / CASE WHEN im > 0 THEN im ELSE 1 END AS f_monetary
FROM logged, q
