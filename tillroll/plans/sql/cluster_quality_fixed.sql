-- uses: clean_lines rfm_tables
WITH cm AS (
  SELECT cluster, count(*) AS n, avg(f_recency) AS mr, avg(f_frequency) AS mf, avg(f_monetary) AS mm
  FROM assigned GROUP BY cluster
),
spread AS (
  SELECT a.cluster,
         avg(sqrt((a.f_recency - c.mr) ** 2 + (a.f_frequency - c.mf) ** 2 + (a.f_monetary - c.mm) ** 2)) AS s,
         sum((a.f_recency - c.mr) ** 2 + (a.f_frequency - c.mf) ** 2 + (a.f_monetary - c.mm) ** 2) AS wss
  FROM assigned a JOIN cm c USING (cluster) GROUP BY a.cluster
),
db AS (
  SELECT avg(worst) AS v FROM (
    SELECT a.cluster, max((sa.s + sb.s) / sqrt((a.mr - b.mr) ** 2 + (a.mf - b.mf) ** 2 + (a.mm - b.mm) ** 2)) AS worst
    FROM cm a JOIN cm b ON a.cluster <> b.cluster
         JOIN spread sa ON sa.cluster = a.cluster JOIN spread sb ON sb.cluster = b.cluster
    GROUP BY a.cluster)
),
overall AS (SELECT avg(f_recency) AS r, avg(f_frequency) AS f, avg(f_monetary) AS m, count(*) AS n FROM assigned),
ch AS (
  SELECT (sum(c.n * ((c.mr - o.r) ** 2 + (c.mf - o.f) ** 2 + (c.mm - o.m) ** 2)) / (count(*) - 1))
         / ((SELECT sum(wss) FROM spread) / (max(o.n) - count(*))) AS v
  FROM cm c, overall o
),
pairs AS (
  SELECT p.customer_id AS pid, p.cluster AS own, q.cluster AS other, sum(sqrt((p.f_recency - q.f_recency) ** 2 + (p.f_frequency - q.f_frequency) ** 2 + (p.f_monetary - q.f_monetary) ** 2)) AS ds, count(*) AS c
  FROM assigned p, assigned q GROUP BY 1, 2, 3
),
per AS (
  SELECT pid, max(c) FILTER (WHERE other = own) AS own_n, max(ds) FILTER (WHERE other = own) AS own_s,
         min(ds / c) FILTER (WHERE other <> own) AS b
  FROM pairs GROUP BY pid
),
sil AS (
  SELECT avg(CASE WHEN own_n <= 1 THEN 0
                  ELSE (b - own_s / (own_n - 1)) / greatest(own_s / (own_n - 1), b) END) AS v FROM per
)
SELECT CAST((SELECT count(*) FROM cm) AS INTEGER) AS k, (SELECT sum(dist2) FROM assigned) AS inertia,
       (SELECT v FROM sil) AS silhouette, (SELECT v FROM db) AS davies_bouldin, (SELECT v FROM ch) AS calinski_harabasz
