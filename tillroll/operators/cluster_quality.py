"""Cluster-validity scores: inertia, silhouette, Davies-Bouldin, Calinski-Harabasz.

Inertia, Davies-Bouldin and Calinski-Harabasz need only per-cluster
aggregates (k rows).  The silhouette needs every point's mean Euclidean
distance to every cluster: the full version measures every point against all,
near ones one by one and far ones by interpolation; the sampled version
measures a bounded, hash-chosen set of probe points against all points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.polynomial.chebyshev import chebvander
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.clustering import Centers
from tillroll.operators.features import FEATURES
from tillroll.session import cut_lineage

# Chebyshev nodes between -1 and 1, and what turns Chebyshev polynomials into weights of the nodes.
NODES = 8
_NODES = np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES)
_TO_NODES = (chebvander(_NODES, NODES - 1) * np.where(np.arange(NODES) > 0, 2, 1) / NODES).T

_PARTIAL_SCHEMA = "probe_id long, own int, cluster int, dsum double, cnt long"


def _points(features: DataFrame, labels: DataFrame, cols: Sequence[str]) -> DataFrame:
    return features.select("customer_id", *cols).join(labels.select("customer_id", "cluster"), "customer_id")


def _partial_sums(probes: pd.DataFrame, refs: pd.DataFrame, cols: Sequence[str]) -> pd.DataFrame:
    """Sum and count of Euclidean distances from each probe to the refs of each cluster."""
    if probes.empty or refs.empty:
        return pd.DataFrame({"probe_id": pd.Series(dtype="int64"), "own": pd.Series(dtype="int32"),
                             "cluster": pd.Series(dtype="int32"), "dsum": pd.Series(dtype="float64"),
                             "cnt": pd.Series(dtype="int64")})
    p = probes[list(cols)].to_numpy(dtype=np.float64)
    r = refs[list(cols)].to_numpy(dtype=np.float64)
    d = np.sqrt(np.maximum(((p[:, None, :] - r[None, :, :]) ** 2).sum(axis=2), 0.0))
    ref_clusters = refs["cluster"].to_numpy()
    out = []
    for c in np.unique(ref_clusters):
        mask = ref_clusters == c
        out.append(pd.DataFrame({
            "probe_id": probes["customer_id"].to_numpy(dtype=np.int64),
            "own": probes["cluster"].to_numpy(dtype=np.int32),
            "cluster": np.int32(c),
            "dsum": d[:, mask].sum(axis=1),
            "cnt": np.int64(mask.sum()),
        }))
    return pd.concat(out, ignore_index=True)


def _silhouette_from_sums(sums: DataFrame) -> DataFrame:
    """Mean silhouette from per-(probe, cluster) distance sums; a singleton scores 0."""
    per = sums.groupBy("probe_id", "own", "cluster").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt"))
    probe = per.groupBy("probe_id").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("cnt"))).alias("own_n"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("dsum"))).alias("own_sum"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("dsum") / F.col("cnt"))).alias("b"),
    )
    a = F.col("own_sum") / (F.col("own_n") - 1)
    s = (F.when(F.col("own_n") <= 1, F.lit(0.0))
          .otherwise(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b")))))
    return probe.select(F.coalesce(s, F.lit(0.0)).alias("s")).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("probes"), F.avg("s").alias("silhouette"))


def silhouette_exact(features: DataFrame, labels: DataFrame, cols: Sequence[str] = FEATURES,
                     block_rows: int | None = None) -> DataFrame:
    """Mean silhouette of one labelling over all points (one row: probes, silhouette)."""
    one = labels.select("customer_id", F.array("cluster").alias("labels"))
    return silhouettes(features, one, 1, cols, block_rows).select("probes", "silhouette")


def hashed_probes(features: DataFrame, probes: int, seed: int = 0) -> DataFrame:
    """The ``probes`` customers with the smallest seeded hash of their id (value-blind sample)."""
    return (features.withColumn("_h", F.xxhash64(F.col("customer_id"), F.lit(seed)))
            .orderBy("_h", "customer_id").limit(probes).drop("_h"))


def silhouette_sampled(features: DataFrame, labels: DataFrame, probes: int = 2000, seed: int = 0,
                       cols: Sequence[str] = FEATURES) -> DataFrame:
    """Silhouette estimated from at most ``probes`` hash-chosen customers, each exact against all.

    The probe set is a bounded top-k by hash, shipped to every task; each
    task returns probe-by-cluster sums for its slice of points.  Cost is
    probes x points.
    """
    pts = _points(features, labels, cols)
    chosen = hashed_probes(pts, probes, seed).toPandas()
    cols = list(cols)

    def fn(batches):
        for batch in batches:
            yield _partial_sums(chosen, batch, cols)

    sums = pts.mapInPandas(fn, _PARTIAL_SCHEMA)
    return _silhouette_from_sums(sums)


def cluster_stats(features: DataFrame, labels: DataFrame, centers: Centers | None = None,
                  cols: Sequence[str] = FEATURES) -> DataFrame:
    """Per cluster: size, mean, sum of squared distances to the mean and to the given center,
    and mean distance to the mean."""
    pts = _points(features, labels, cols)
    means = pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols])
    if centers is not None:
        rows = [(i, *map(float, c)) for i, c in enumerate(centers)]
        given = pts.sparkSession.createDataFrame(rows, ["cluster", *[f"g_{c}" for c in cols]])
    else:
        given = means.select("cluster", *[F.col(f"m_{c}").alias(f"g_{c}") for c in cols])
    # Both ``means`` and ``given`` hold one row per cluster.
    joined = pts.join(F.broadcast(means), "cluster").join(F.broadcast(given), "cluster")
    d2_mean = sum(((F.col(c) - F.col(f"m_{c}")) ** 2 for c in cols), F.lit(0.0))
    d2_given = sum(((F.col(c) - F.col(f"g_{c}")) ** 2 for c in cols), F.lit(0.0))
    return joined.groupBy("cluster").agg(
        F.first("n").alias("n"), *[F.first(f"m_{c}").alias(f"m_{c}") for c in cols],
        F.sum(d2_mean).alias("wss"), F.sum(d2_given).alias("inertia"),
        F.avg(F.sqrt(d2_mean)).alias("spread"))


def cluster_quality(features: DataFrame, labels: DataFrame, centers: Centers | None = None,
                    cols: Sequence[str] = FEATURES, silhouette: str = "exact", probes: int = 2000) -> DataFrame:
    """One row: k, inertia, silhouette, davies_bouldin, calinski_harabasz.

    Only non-empty clusters count.  Inertia is measured to ``centers`` when
    given, else to the cluster means.  The silhouette is null unless
    2 <= k <= n - 1.
    """
    stats = cluster_stats(features, labels, centers, cols)
    rows = stats.collect()
    k = len(rows)
    n = sum(r["n"] for r in rows)
    inertia = float(sum(r["inertia"] for r in rows))
    means = np.array([[r[f"m_{c}"] for c in cols] for r in rows], dtype=float)
    spread = np.array([r["spread"] for r in rows], dtype=float)
    sizes = np.array([r["n"] for r in rows], dtype=float)
    wss = float(sum(r["wss"] for r in rows))
    db = ch = None
    if k >= 2:
        dist = np.sqrt(((means[:, None, :] - means[None, :, :]) ** 2).sum(axis=2))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = (spread[:, None] + spread[None, :]) / dist
        np.fill_diagonal(ratio, -np.inf)
        db = float(np.mean(np.max(ratio, axis=1)))
        overall = (means * sizes[:, None]).sum(axis=0) / n
        between = float((sizes * ((means - overall) ** 2).sum(axis=1)).sum())
        ch = float((between / (k - 1)) / (wss / (n - k))) if n > k and wss > 0 else None
    sil = None
    if 2 <= k <= n - 1 and silhouette != "none":
        scorer = silhouette_exact if silhouette == "exact" else None
        res = (scorer(features, labels, cols) if scorer else
               silhouette_sampled(features, labels, probes, cols=cols)).first()
        sil = None if res["silhouette"] is None else float(res["silhouette"])
    spark = features.sparkSession
    schema = "k int, inertia double, silhouette double, davies_bouldin double, calinski_harabasz double"
    return spark.createDataFrame([(k, inertia, sil, db, ch)], schema)


class _Cell:
    """Points that lie close together, and their distances summed over the points of every cluster.

    Sums over points far from the cell change smoothly within it: they are
    measured at ``NODES`` places along each side and interpolated, to about eight
    digits.  Near points go on to the halves of the cell, and the smallest
    cells measure their distances one by one.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray, clusters: int) -> None:
        low, high = points[rows].min(axis=0), points[rows].max(axis=0)
        self.rows, self.halves = rows, []
        self.middle, self.reach = (low + high) / 2, (high - low) / 2
        wide = self.reach > 0
        if not wide.any():
            self.at = points[rows[:1]]
        elif len(rows) <= NODES ** int(wide.sum()):
            self.at = points[rows]
        else:
            sides = [m + r * _NODES if r > 0 else np.array([m]) for m, r in zip(self.middle, self.reach)]
            self.at = np.stack(np.meshgrid(*sides, indexing="ij"), axis=-1).reshape(-1, len(sides))
            order = rows[np.argpartition(points[rows, np.argmax(self.reach)], len(rows) // 2)]
            self.halves = [_Cell(points, half, clusters) for half in np.array_split(order, 2)]
        self.sums = np.zeros((len(self.at), clusters))

    def add(self, others: np.ndarray, members: np.ndarray) -> None:
        """Adds the distances to ``others``, whose clusters are the ones in the rows of ``members``."""
        if self.halves:
            far = (np.abs(others - self.middle) > self.reach + 2 * self.reach.max()).any(axis=1)
            if not far.all():
                for half in self.halves:
                    half.add(others[~far], members[~far])
            others, members = others[far], members[far]
        for k in range(0, len(others), 256):
            squares = sum(np.subtract.outer(x, y) ** 2 for x, y in zip(others[k:k + 256].T, self.at.T))
            self.sums += np.sqrt(squares).T @ members[k:k + 256]

    def collect(self, total: np.ndarray) -> None:
        """Writes the sums of every point to its row of ``total``."""
        for half in self.halves:
            half.sums += self._weights(half.at) @ self.sums
            half.collect(total)
        if not self.halves:
            total[self.rows] = self.sums

    def _weights(self, at: np.ndarray) -> np.ndarray:
        """How much each node counts at the given places."""
        weights = np.ones((len(at), 1))
        for x, m, r in zip(at.T, self.middle, self.reach):
            if r > 0:
                side = chebvander((x - m) / r, NODES - 1) @ _TO_NODES
                weights = (weights[:, :, None] * side[:, None, :]).reshape(len(at), -1)
        return weights


def _scores(sums: np.ndarray, own: np.ndarray, clusters: list[tuple[int, int]], sizes: np.ndarray) -> pd.DataFrame:
    """Silhouettes of some points, added up for each labelling."""
    out = []
    for t in sorted({t for t, _ in clusters}):
        of = [i for i, (labelling, _) in enumerate(clusters) if labelling == t]
        here, n = own[:, of] > 0, sizes[of]
        with np.errstate(divide="ignore", invalid="ignore"):
            a = (sums[:, of] * here).sum(axis=1) / ((here * n).sum(axis=1) - 1)
            b = np.where(here, np.inf, sums[:, of] / n).min(axis=1)
            score = (b - a) / np.maximum(a, b)
        fine = ((here * n).sum(axis=1) > 1) & (np.maximum(a, b) > 0) & (len(of) > 1)
        out.append((t, len(sums), float(np.where(fine, score, 0.0).sum())))
    return pd.DataFrame(out, columns=["labelling", "probes", "total"])


def silhouettes(features: DataFrame, labels: DataFrame, width: int, cols: Sequence[str] = FEATURES,
                block_rows: int | None = None) -> DataFrame:
    """Mean silhouette of several labellings of the same points, every point measured against all.

    ``labels`` holds customer_id and ``labels``, an array with one cluster per
    labelling.  Points that lie close together form blocks of about
    ``block_rows``, by default more for more points.  Each block meets all points as
    a stream, so a task holds no more than its block.  A point alone in its
    cluster scores 0.  Returns labelling, probes, silhouette.
    """
    cols = list(cols)
    pts = features.select("customer_id", *cols).join(labels.select("customer_id", "labels"), "customer_id")
    # One row per combination of clusters that some point has.
    kinds = pts.groupBy("labels").agg(F.count(F.lit(1)).alias("n")).collect()
    clusters = sorted({(t, c) for r in kinds for t, c in enumerate(r.labels)})
    members = np.array([[float(r.labels[t] == c) for t, c in clusters] for r in kinds]).reshape(len(kinds), len(clusters))
    counts = np.array([r.n for r in kinds], dtype=float)
    sizes, n = counts @ members, int(counts.sum())
    blocks = max(1, math.ceil(n / (block_rows or max(2048, 16 * math.isqrt(n)))))

    numbers = features.sparkSession.createDataFrame([(r.labels, i) for i, r in enumerate(kinds)], T.StructType([
        T.StructField("labels", pts.schema["labels"].dataType), T.StructField("kind", T.IntegerType())]))
    pts = pts.join(F.broadcast(numbers), "labels").select("customer_id", "kind", *cols)
    # Ranges of the interleaved bits of the coordinates hold points that lie close together.
    ends = pts.agg(*[F.min(c).alias(f"low_{c}") for c in cols], *[F.max(c).alias(f"high_{c}") for c in cols]).first()
    place, bits = F.lit(0).cast(T.LongType()), min(8, 60 // len(cols))
    for d, c in enumerate(cols):
        span = (ends[f"high_{c}"] - ends[f"low_{c}"] if n else 0) or 1.0
        step = F.floor((F.col(c) - F.lit(ends[f"low_{c}"])) / F.lit(span) * (2 ** bits - 1)).cast(T.LongType())
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(step, bit) % 2, len(cols) * bit + d)
    own = cut_lineage(pts.repartitionByRange(blocks, place, F.xxhash64("customer_id"))
                      .select(F.spark_partition_id().alias("block"), "kind", *cols))
    every = own.drop("block").crossJoin(F.broadcast(own.select("block").distinct()))
    # A block's own points come first, then all points.
    rows = (own.withColumn("other", F.lit(False)).unionByName(every.withColumn("other", F.lit(True)))
            .repartitionById(blocks, "block").sortWithinPartitions("block", "other"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, cell = None, [], None

        def finish() -> Iterator[pd.DataFrame]:
            if cell is not None:
                sums = np.zeros((len(cell.rows), len(clusters)))
                cell.collect(sums)
                yield _scores(sums, members[np.concatenate([h["kind"] for h in held])], clusters, sizes)

        for batch in batches:
            for (block, other), part in batch.groupby(["block", "other"]):
                if block != current:
                    yield from finish()
                    current, held, cell = block, [], None
                if not other:
                    held.append(part)
                    continue
                if cell is None:
                    points = np.concatenate([h[cols].to_numpy(np.float64) for h in held])
                    cell = _Cell(points, np.arange(len(points)), len(clusters))
                cell.add(part[cols].to_numpy(np.float64), members[part["kind"]])
        yield from finish()

    return rows.mapInPandas(score, "labelling int, probes long, total double").groupBy("labelling").agg(
        F.sum("probes").alias("probes"), (F.sum("total") / F.sum("probes")).alias("silhouette"))


def sweep_quality(features: DataFrame, fitted: dict[int, list[list[float]]],
                  cols: Sequence[str] = FEATURES) -> DataFrame:
    """k, inertia, silhouette, Davies-Bouldin and Calinski-Harabasz for several fitted clusterings.

    Every clustering is scored about its cluster means, in one aggregation
    pass and one silhouette pass over the points for all of them.
    """
    from tillroll.operators.clustering import nearest_center

    ks = sorted(fitted)
    labelled = features.select("customer_id", *cols, F.array(*[
        nearest_center(fitted[k], cols)["cluster"] for k in ks]).alias("labels")).cache()
    long = labelled.select("customer_id", *cols, F.posexplode("labels").alias("labelling", "cluster"))
    means = long.groupBy("labelling", "cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols])
    # One row per (labelling, cluster): at most the sum of the k values.
    joined = long.join(F.broadcast(means), ["labelling", "cluster"])
    d2 = sum(((F.col(c) - F.col(f"m_{c}")) ** 2 for c in cols), F.lit(0.0))
    rows = joined.groupBy("labelling", "cluster").agg(
        F.first("n").alias("n"), *[F.first(f"m_{c}").alias(f"m_{c}") for c in cols],
        F.sum(d2).alias("wss"), F.avg(F.sqrt(d2)).alias("spread")).collect()
    sil = {r.labelling: r.silhouette for r in silhouettes(labelled, labelled, len(ks), cols).collect()}
    out = []
    for t, k in enumerate(ks):
        part = [r for r in rows if r.labelling == t]
        n = sum(r.n for r in part)
        kk = len(part)
        means_arr = np.array([[r[f"m_{c}"] for c in cols] for r in part], dtype=float)
        spread = np.array([r.spread for r in part], dtype=float)
        sizes = np.array([r.n for r in part], dtype=float)
        wss = float(sum(r.wss for r in part))
        db = ch = None
        if kk >= 2:
            dist = np.sqrt(((means_arr[:, None, :] - means_arr[None, :, :]) ** 2).sum(axis=2))
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = (spread[:, None] + spread[None, :]) / dist
            np.fill_diagonal(ratio, -np.inf)
            db = float(np.mean(np.max(ratio, axis=1)))
            overall = (means_arr * sizes[:, None]).sum(axis=0) / n
            between = float((sizes * ((means_arr - overall) ** 2).sum(axis=1)).sum())
            ch = float((between / (kk - 1)) / (wss / (n - kk))) if n > kk and wss > 0 else None
        score = sil.get(t) if 2 <= kk <= n - 1 else None
        out.append((kk, wss, None if score is None else float(score), db, ch))
    labelled.unpersist()
    schema = "k int, inertia double, silhouette double, davies_bouldin double, calinski_harabasz double"
    return features.sparkSession.createDataFrame(out, schema)
