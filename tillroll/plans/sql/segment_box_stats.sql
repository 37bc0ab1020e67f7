-- uses: clean_lines rfm_tables
WITH long AS (
  SELECT cluster_label, 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM view
  UNION ALL SELECT cluster_label, 'frequency', CAST(frequency AS DOUBLE) FROM view
  UNION ALL SELECT cluster_label, 'monetary', CAST(monetary AS DOUBLE) FROM view
),
q AS (
  SELECT cluster_label, metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY 1, 2
),
w AS (
  SELECT q.cluster_label, q.metric, q.q1, q.median, q.q3,
         min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM long JOIN q USING (cluster_label, metric) GROUP BY 1, 2, 3, 4, 5
)
SELECT w.cluster_label, w.metric, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       CAST((SELECT count(*) FROM long l WHERE l.cluster_label = w.cluster_label AND l.metric = w.metric
             AND (l.v < w.lower_whisker OR l.v > w.upper_whisker)) AS BIGINT) AS outliers
FROM w
