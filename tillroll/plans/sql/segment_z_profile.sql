-- uses: clean_lines rfm_tables
WITH m AS (
  SELECT cluster_label, avg(CAST(recency AS DOUBLE)) AS recency_mean, avg(CAST(frequency AS DOUBLE)) AS frequency_mean,
         CAST(avg(monetary) AS DOUBLE) AS monetary_mean
  FROM view GROUP BY cluster_label
)
SELECT cluster_label, recency_mean, frequency_mean, monetary_mean,
       CASE WHEN stddev_pop(recency_mean) OVER () > 0 THEN (recency_mean - avg(recency_mean) OVER ()) / stddev_pop(recency_mean) OVER () ELSE 0 END AS z_recency,
       CASE WHEN stddev_pop(frequency_mean) OVER () > 0 THEN (frequency_mean - avg(frequency_mean) OVER ()) / stddev_pop(frequency_mean) OVER () ELSE 0 END AS z_frequency,
       CASE WHEN stddev_pop(monetary_mean) OVER () > 0 THEN (monetary_mean - avg(monetary_mean) OVER ()) / stddev_pop(monetary_mean) OVER () ELSE 0 END AS z_monetary
FROM m
