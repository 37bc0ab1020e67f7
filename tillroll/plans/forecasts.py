"""Models fitted at an earlier date and applied later: saved segments and repeat purchases."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import CHOSEN_K, SEED, SNAPSHOT
from tillroll.functions.columns import snapshot_start
from tillroll.operators import clustering, features, rfm
from tillroll.operators.sales import purchases
from tillroll.plans.inputs import clean_lines, layer_root
from tillroll.sources import layers

CENTRES = ["centre_recency", "centre_frequency", "centre_monetary"]


def fit_segment_model(customers: DataFrame, k: int = CHOSEN_K, seed: int = SEED) -> DataFrame:
    """K-Means segments as a table: per cluster its label and centre, and the feature scales of the fit."""
    feats, scales = features.prepare_features(customers)
    centres, _ = clustering.fit_kmeans(feats, k, seed)
    names = clustering.label_clusters(clustering.cluster_profile(customers, clustering.assign_clusters(feats, centres)))
    table = customers.sparkSession.createDataFrame(
        [(i, *c) for i, c in enumerate(centres)], "cluster int, " + ", ".join(f"{c} double" for c in CENTRES))
    # k rows, each with the single row of scales.
    model = table.join(names.select("cluster", "cluster_label"), "cluster").crossJoin(F.broadcast(scales))
    return model


def apply_segment_model(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Scaled features, nearest stored centre and its label for each customer."""
    scales = model.drop("cluster", "cluster_label", *CENTRES).limit(1)
    feats = features.apply_scale(features.log_features(customers), scales)
    centres = [[row[c] for c in CENTRES] for row in model.orderBy("cluster").collect()]
    nearest = feats.withColumn("cluster", clustering.nearest_center(centres)["cluster"])
    return nearest.join(F.broadcast(model.select("cluster", "cluster_label", *CENTRES)), "cluster").select(
        "customer_id", *features.FEATURES, *CENTRES, "cluster_label")


def score_saved_segments(spark: SparkSession, folder: str, fitted: _dt.date = _dt.date(2022, 12, 10),
                         scored: _dt.date = SNAPSHOT) -> DataFrame:
    """Customers of today placed in the segments fitted a year earlier, with their label of that time.

    The model is fitted on what was known at ``fitted``, stored as table
    ``segment_model``, and read back for scoring.
    """
    lines, root = clean_lines(spark, folder), layer_root(spark, folder)
    then = rfm.compute_rfm(lines.where(F.col("invoice_ts") < snapshot_start(fitted)), fitted)
    layers.write_table(fit_segment_model(then), root, "segment_model")
    model = layers.read_table(spark, root, "segment_model")
    before = apply_segment_model(then, model).select("customer_id", F.col("cluster_label").alias("label_before"))
    return apply_segment_model(rfm.compute_rfm(lines, scored), model).join(before, "customer_id", "left")


def predict_repurchase(spark: SparkSession, folder: str, learned: _dt.date = _dt.date(2023, 6, 13),
                       checked: _dt.date = _dt.date(2023, 9, 11), today: _dt.date = SNAPSHOT,
                       days: int = 90) -> DataFrame:
    """How likely each customer buys again within ``days``, for a date with a known outcome and for today.

    A logistic regression on logged recency, frequency and monetary value
    learns from the customers at ``learned`` and what they did next.  Without
    such customers there is nothing to learn from, and the result has no rows.
    """
    lines = clean_lines(spark, folder)
    known = rfm.compute_rfm(rfm.lines_before(lines, [learned, checked, today]), F.col("snapshot"), by=["snapshot"])
    starts = F.array(*[F.lit(d) for d in (learned, checked)])
    bought = purchases(lines).select("customer_id", F.to_date("invoice_ts").alias("day")).select(
        "customer_id", F.explode(F.filter(starts, lambda d: (F.col("day") >= d) & (F.col("day") < F.date_add(d, days)))).alias("snapshot"))
    known = known.join(bought.distinct().withColumn("bought", F.lit(True)), ["snapshot", "customer_id"], "left")
    outcome = F.when(F.col("snapshot") < today, F.coalesce("bought", F.lit(False)))
    logged = features.log_features(known).columns[1:]
    known = known.withColumns({"returned": outcome} | {
        f: features.signed_log1p(s) for f, s in zip(logged, features.SOURCES)})
    rows = clustering.vectorize(known.withColumn("label", F.col("returned").cast("double")))
    past = rows.where(F.col("snapshot") == learned).select("features", "label")
    told = [F.col("snapshot").alias("as_of"), "customer_id", "recency", "frequency", "monetary", "returned"]
    if past.isEmpty():
        return rows.limit(0).select(*told, F.lit(0.0).alias("probability"))
    scored = LogisticRegression(regParam=1e-3).fit(past).transform(rows.where(F.col("snapshot") != learned))
    return scored.select(*told, vector_to_array("probability")[1].alias("probability"))
