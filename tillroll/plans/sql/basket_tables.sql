-- Frequent itemsets (level by level, up to five items) and association rules over purchase baskets.
bitems AS (SELECT DISTINCT invoice, description AS item FROM purchases WHERE description IS NOT NULL),
nb AS (SELECT count(DISTINCT invoice) AS n, CAST(ceil(0.02 * count(DISTINCT invoice)) AS BIGINT) AS m FROM bitems),
f1 AS (SELECT item AS i1, count(*) AS freq FROM bitems GROUP BY item HAVING count(*) >= (SELECT m FROM nb)),
bf AS (SELECT b.* FROM bitems b JOIN f1 ON f1.i1 = b.item),
f2 AS (
  SELECT x.item AS i1, y.item AS i2, count(*) AS freq
  FROM bf x JOIN bf y ON x.invoice = y.invoice AND x.item < y.item
  GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM nb)
),
c3 AS (SELECT a.i1, a.i2, b.i2 AS i3 FROM f2 a JOIN f2 b ON a.i1 = b.i1 AND a.i2 < b.i2),
f3 AS (
  SELECT c.i1, c.i2, c.i3, count(*) AS freq
  FROM c3 c JOIN bf x ON x.item = c.i1 JOIN bf y ON y.invoice = x.invoice AND y.item = c.i2
       JOIN bf z ON z.invoice = x.invoice AND z.item = c.i3
  GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM nb)
),
c4 AS (SELECT a.i1, a.i2, a.i3, b.i3 AS i4 FROM f3 a JOIN f3 b ON a.i1 = b.i1 AND a.i2 = b.i2 AND a.i3 < b.i3),
f4 AS (
  SELECT c.i1, c.i2, c.i3, c.i4, count(*) AS freq
  FROM c4 c JOIN bf x ON x.item = c.i1 JOIN bf y ON y.invoice = x.invoice AND y.item = c.i2
       JOIN bf z ON z.invoice = x.invoice AND z.item = c.i3 JOIN bf w ON w.invoice = x.invoice AND w.item = c.i4
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= (SELECT m FROM nb)
),
c5 AS (SELECT a.i1, a.i2, a.i3, a.i4, b.i4 AS i5 FROM f4 a JOIN f4 b ON a.i1 = b.i1 AND a.i2 = b.i2 AND a.i3 = b.i3 AND a.i4 < b.i4),
f5 AS (
  SELECT c.i1, c.i2, c.i3, c.i4, c.i5, count(*) AS freq
  FROM c5 c JOIN bf x ON x.item = c.i1 JOIN bf y ON y.invoice = x.invoice AND y.item = c.i2
       JOIN bf z ON z.invoice = x.invoice AND z.item = c.i3 JOIN bf w ON w.invoice = x.invoice AND w.item = c.i4
       JOIN bf v ON v.invoice = x.invoice AND v.item = c.i5
  GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= (SELECT m FROM nb)
),
itemsets AS (
  SELECT [i1] AS items, freq FROM f1
  UNION ALL SELECT [i1, i2], freq FROM f2
  UNION ALL SELECT [i1, i2, i3], freq FROM f3
  UNION ALL SELECT [i1, i2, i3, i4], freq FROM f4
  UNION ALL SELECT [i1, i2, i3, i4, i5], freq FROM f5
),
candidates AS (
  SELECT z.items AS zi, z.freq AS fz, y.y AS y, list_filter(z.items, lambda e: e <> y.y) AS x
  FROM itemsets z, unnest(z.items) AS y(y)
  WHERE len(z.items) >= 2
),
rules AS (
  SELECT c.x AS antecedent, [c.y] AS consequent,
         CAST(c.fz AS DOUBLE) / (SELECT n FROM nb) AS support,
         CAST(c.fz AS DOUBLE) / CAST(ix.freq AS DOUBLE) AS confidence,
         (CAST(c.fz AS DOUBLE) * (SELECT n FROM nb)) / (CAST(ix.freq AS DOUBLE) * CAST(iy.freq AS DOUBLE)) AS lift
  FROM candidates c
  JOIN itemsets ix ON ix.items = c.x
  JOIN itemsets iy ON iy.items = [c.y]
  WHERE c.fz * 10 >= 3 * ix.freq AND c.fz * (SELECT n FROM nb) >= ix.freq * iy.freq
)
