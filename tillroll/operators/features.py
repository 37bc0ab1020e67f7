"""Clustering features: signed-log RFM, standard or robust scaling.

Scaling statistics are plain aggregates over all customers (population
standard deviation; exact interpolated quartiles), which is what the
segmentation is defined on; MLlib's scalers use the sample deviation and
approximate quantiles and do not centre by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import signed_log1p
from tillroll.operators.ranking import quantile_columns

FEATURES = ("f_recency", "f_frequency", "f_monetary")
SOURCES = ("recency", "frequency", "monetary")


def log_features(rfm: DataFrame, log_transform: bool = True) -> DataFrame:
    cols = [(signed_log1p(s) if log_transform else F.col(s).cast(T.DoubleType())).alias(f)
            for s, f in zip(SOURCES, FEATURES)]
    return rfm.select("customer_id", *cols)


def standard_scale(df: DataFrame, cols: Sequence[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """(x - mean) / population std per column (a zero std counts as 1); also returns the statistics."""
    stats = df.agg(*[F.avg(c).alias(f"{c}_center") for c in cols],
                   *[F.stddev_pop(c).alias(f"{c}_scale") for c in cols])
    stats = stats.select(*[F.col(f"{c}_center") for c in cols],
                         *[F.when(F.col(f"{c}_scale") > 0, F.col(f"{c}_scale")).otherwise(F.lit(1.0)).alias(f"{c}_scale")
                           for c in cols])
    return apply_scale(df, stats, cols), stats


def robust_scale(df: DataFrame, cols: Sequence[str] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """(x - median) / (q75 - q25) per column (a zero range counts as 1), exact quartiles.

    The columns are unpivoted and ranked in one distributed pass.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(T.DoubleType()).alias("v")) for c in cols
    ])).alias("cv")).select("cv.column", "cv.v")
    q = quantile_columns(long, "v", [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"], ["column"])
    spread = F.col("_q3") - F.col("_q1")
    stats = q.agg(
        *[F.max(F.when(F.col("column") == c, F.col("_q2"))).alias(f"{c}_center") for c in cols],
        *[F.max(F.when(F.col("column") == c, F.when(spread > 0, spread).otherwise(F.lit(1.0))))
          .alias(f"{c}_scale") for c in cols],
    )
    return apply_scale(df, stats, cols), stats


def apply_scale(df: DataFrame, stats: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """(x - center) / scale with fitted statistics."""
    # ``stats`` is a single row, attached to every customer.
    joined = df.crossJoin(F.broadcast(stats))
    keep = [c for c in df.columns if c not in cols]
    return joined.select(*keep, *[((F.col(c) - F.col(f"{c}_center")) / F.col(f"{c}_scale")).alias(c) for c in cols])


def prepare_features(rfm: DataFrame, log_transform: bool = True, scaler: str = "standard") -> tuple[DataFrame, DataFrame]:
    """Optional signed log, then standard or robust scaling; returns features and fitted statistics."""
    logged = log_features(rfm, log_transform)
    if scaler == "standard":
        return standard_scale(logged)
    if scaler == "robust":
        return robust_scale(logged)
    raise ValueError(f"unknown scaler {scaler!r}; use 'standard' or 'robust'")
