"""K-Means segmentation: fitting, assignment, value-tier labels and PCA.

MLlib fits K-Means and PCA; only centers and components reach the driver.
Final assignments use built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import SEED
from tillroll.functions.columns import tier_label
from tillroll.operators.features import FEATURES

Centers = list[list[float]]

# Centers that move less than this stand still: above the rounding of sums
# that are added in another order, below the pull of one customer among millions.
STILL = 1e-10


def squared_distance(center: Sequence[float], cols: Sequence[str] = FEATURES) -> Column:
    total = F.lit(0.0)
    for c, v in zip(cols, center):
        total = total + (F.col(c) - F.lit(float(v))) ** 2
    return total


def nearest_center(centers: Centers, cols: Sequence[str] = FEATURES) -> Column:
    """struct(dist2, cluster) of the nearest center; ties go to the lower cluster id."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(c, cols).alias("dist2"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centers)
    ]))


def assign_clusters(features: DataFrame, centers: Centers, cols: Sequence[str] = FEATURES) -> DataFrame:
    """customer_id, cluster and squared distance to the nearest of the given centers."""
    return (features.withColumn("_near", nearest_center(centers, cols))
                    .select("customer_id", F.col("_near.cluster").cast(T.IntegerType()).alias("cluster"),
                            F.col("_near.dist2").alias("dist2")))


def vectorize(features: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(features)


def fit_kmeans_runs(features: DataFrame, ks: Sequence[int], seed: int = SEED, n_init: int = 10,
                    max_iter: int = 1000, cols: Sequence[str] = FEATURES, parallelism: int = 8,
                    rows_per_partition: int = 100_000) -> dict[int, tuple[Centers, float]]:
    """Centers and inertia of the best of ``n_init`` seeded K-Means starts for every k in ``ks``.

    The points are cached once and ``parallelism`` fits run at a time, so
    their small jobs fill the cluster together.  A fit ends when its centers
    stand still, which makes its clusters a local optimum: every customer is
    nearest to the mean of its own cluster.  Fewer distinct points than
    clusters are an error.  Among starts without an empty
    cluster the lowest inertia wins, ties go to the earlier seed.  A fit that
    is still moving after ``max_iter`` iterations is an error.
    """
    spark = features.sparkSession
    points = vectorize(features, cols).select("features")
    # Every iteration is a job: few partitions for a small table, more as it grows.
    points = (points.repartition(max(1, math.ceil(features.count() / rows_per_partition)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        distinct = points.distinct().limit(max(ks)).count()
        if distinct < max(ks):
            raise ValueError(f"{distinct} distinct points cannot form {max(ks)} clusters")

        def fit(run: tuple[int, int]) -> KMeansModel:
            k, start = run
            model = KMeans(k=k, seed=start, maxIter=max_iter, tol=STILL).fit(points)
            if model.summary.numIter >= max_iter:
                raise RuntimeError(f"K-Means with k = {k} still moves after {max_iter} iterations")
            return model

        runs = [(k, seed + j) for k in ks for j in range(n_init)]
        with ThreadPoolExecutor(parallelism) as pool:
            models = list(pool.map(inheritable_thread_target(spark)(fit), runs))
        return {k: _best_fit([m for (of, _), m in zip(runs, models) if of == k], k) for k in ks}
    finally:
        points.unpersist()


def _best_fit(models: Sequence[KMeansModel], k: int) -> tuple[Centers, float]:
    """The model of lowest inertia that has k clusters with members."""
    for model in sorted(models, key=lambda m: m.summary.trainingCost):
        sizes = model.summary.clusterSizes
        if len(sizes) == k and min(sizes) > 0:
            return [[float(v) for v in c] for c in model.clusterCenters()], float(model.summary.trainingCost)
    raise ValueError(f"no start gave {k} clusters with members; use more starts")


def fit_kmeans(features: DataFrame, k: int, seed: int = SEED, n_init: int = 10, max_iter: int = 1000,
               cols: Sequence[str] = FEATURES) -> tuple[Centers, float]:
    """Best of ``n_init`` seeded k-means++ starts, iterated to a local optimum; centers and inertia."""
    return fit_kmeans_runs(features, [k], seed, n_init, max_iter, cols)[k]


def kmeans_segments(features: DataFrame, k: int, seed: int = SEED, n_init: int = 10,
                    cols: Sequence[str] = FEATURES) -> tuple[DataFrame, Centers]:
    """Fit K-Means and return (customer_id, cluster, dist2) with the centers."""
    centers, _ = fit_kmeans(features, k, seed, n_init, cols=cols)
    return assign_clusters(features, centers, cols), centers


def cluster_profile(rfm: DataFrame, labels: DataFrame) -> DataFrame:
    """Size and unweighted mean recency, frequency, monetary per cluster, in original units."""
    return (rfm.join(labels.select("customer_id", "cluster"), "customer_id")
            .groupBy("cluster").agg(
                F.count(F.lit(1)).cast(T.LongType()).alias("customers"),
                F.avg(F.col("recency").cast(T.DoubleType())).alias("recency_mean"),
                F.avg(F.col("frequency").cast(T.DoubleType())).alias("frequency_mean"),
                F.avg(F.col("monetary")).cast(T.DoubleType()).alias("monetary_mean")))


def label_clusters(profile: DataFrame) -> DataFrame:
    """Rank clusters by -z(recency) + z(frequency) + z(monetary) and name them by value tier.

    z is taken across the clusters with the population std (0 when the spread
    is 0).  Ties go to the lower cluster id.
    """
    everything = Window.partitionBy()

    def z(c: str) -> Column:
        sd = F.stddev_pop(c).over(everything)
        return F.when(sd > 0, (F.col(c) - F.avg(c).over(everything)) / sd).otherwise(F.lit(0.0))

    scored = profile.withColumn("value_score", -z("recency_mean") + z("frequency_mean") + z("monetary_mean"))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("value_score").desc(), F.col("cluster").asc())).cast(T.IntegerType()))
    return ranked.select(F.col("cluster").cast(T.IntegerType()).alias("cluster"), "value_score", "rank",
                         tier_label("rank").alias("cluster_label"))


def attach_labels(rfm: DataFrame, labels: DataFrame, names: DataFrame) -> DataFrame:
    """customer_segments: RFM values, cluster and tier label per customer."""
    # ``names`` has one row per cluster.
    return (rfm.join(labels.select("customer_id", "cluster"), "customer_id")
            .join(F.broadcast(names.select("cluster", "cluster_label")), "cluster")
            .select("customer_id", "recency", "frequency", "monetary", "cluster", "cluster_label"))


def pca_projection(features: DataFrame, cols: Sequence[str] = FEATURES, k: int = 2) -> DataFrame:
    """Projections on the leading principal components and explained-variance ratios.

    MLlib computes the covariance and its eigenvectors; each component is then
    signed so its largest-magnitude loading is positive, which makes the
    result repeatable.  Features are expected to be centred.  An empty table
    gives no rows.  Where customers do not differ (a single one included),
    projections and ratios are 0.
    """
    spread = features.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.max(c) - F.min(c), F.lit(0.0)).alias(c) for c in cols]).first()
    if not any(spread[c] > 0 for c in cols):
        names = [f"pc{j + 1}" for j in range(k)] + [f"explained_{j + 1}" for j in range(k)]
        return features.select("customer_id", *[F.lit(0.0).alias(name) for name in names])
    model = PCA(k=k, inputCol="features", outputCol="_pcs").fit(vectorize(features, cols))
    loadings = model.pc.toArray()
    ratios = [float(v) for v in model.explainedVariance.toArray()]
    outs = []
    for j in range(k):
        vec = loadings[:, j]
        sign = 1.0 if vec[int(np.argmax(np.abs(vec)))] >= 0 else -1.0
        expr = F.lit(0.0)
        for c, w in zip(cols, vec):
            expr = expr + F.col(c) * F.lit(float(sign * w))
        outs.append(expr.alias(f"pc{j + 1}"))
    return features.select("customer_id", *outs,
                           *[F.lit(r).alias(f"explained_{j + 1}") for j, r in enumerate(ratios)])
