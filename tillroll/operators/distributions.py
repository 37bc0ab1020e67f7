"""Distributions: equal-width and log-spaced histograms, summary statistics, value counts.

Histograms return every bin, empty ones with 0, so their shape does not depend
on the data.  Bin edges follow the evenly spaced edge rule lo + i (hi - lo) / bins
with the last edge at the maximum; each bin is half-open except the last,
which also holds the maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.ranking import quantile_columns


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of x between lo and hi, corrected against the exact edges."""
    width = (hi - lo) / bins
    first = F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))) + 1
    b0 = F.least(F.greatest(first, F.lit(1)), F.lit(bins))
    edge_lo = lo + (b0 - 1) * width
    edge_hi = F.when(b0 == bins, hi).otherwise(lo + b0 * width)
    return (F.when(x < edge_lo, b0 - 1)
             .when((x >= edge_hi) & (b0 < bins), b0 + 1)
             .otherwise(b0)).cast(T.IntegerType())


def equal_width_histogram(df: DataFrame, value: str, bins: int, partition_by: Sequence[str] = (),
                          count_col: str = "count", clip_max: float | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each group's minimum to its maximum.

    When min = max the bins span min - 0.5 to min + 0.5 and bin 1 holds every
    value.  ``clip_max`` lowers larger values to it first.  Nulls are ignored.
    """
    groups = list(partition_by)
    x = F.col(value).cast(T.DoubleType())
    if clip_max is not None:
        x = F.least(x, F.lit(float(clip_max)))
    vals = df.select(*groups, x.alias("_h_x")).where(F.col("_h_x").isNotNull())
    ranges = vals.groupBy(*groups).agg(F.min("_h_x").alias("_h_min"), F.max("_h_x").alias("_h_max"))
    ranges = ranges.select(
        *groups, "_h_min", "_h_max",
        F.when(F.col("_h_min") == F.col("_h_max"), F.col("_h_min") - 0.5).otherwise(F.col("_h_min")).alias("_h_lo"),
        F.when(F.col("_h_min") == F.col("_h_max"), F.col("_h_min") + 0.5).otherwise(F.col("_h_max")).alias("_h_hi"),
    )
    lo, hi = F.col("_h_lo"), F.col("_h_hi")
    # One range row per group (a label and metric), or a single row attached to every value.
    binned = vals.join(F.broadcast(ranges), groups) if groups else vals.crossJoin(F.broadcast(ranges))
    binned = binned.withColumn(
        "bin",
        F.when(F.col("_h_min") == F.col("_h_max"), F.lit(1)).otherwise(_bin_of(F.col("_h_x"), lo, hi, bins)),
    )
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias(count_col))
    width = (hi - lo) / bins
    spine = ranges.select(*groups, "_h_lo", "_h_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spine = spine.select(
        *groups, F.col("bin").cast(T.IntegerType()).alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("hi"),
    )
    out = spine.join(counts, [*groups, "bin"], "left")
    return out.select(*groups, "bin", "lo", "hi",
                      F.coalesce(F.col(count_col), F.lit(0)).cast(T.LongType()).alias(count_col))


def log_histogram(df: DataFrame, value: str, bins: int = 49, top_exponent: float = 6.0,
                  count_col: str = "count") -> DataFrame:
    """Counts in log-spaced bins between 1 and 10^top_exponent.

    Edges are 10^(top_exponent * i / bins); values below 1 are raised to 1 and
    values above the last edge are not counted.
    """
    step = top_exponent / bins
    x = F.greatest(F.col(value).cast(T.DoubleType()), F.lit(1.0))
    top = F.pow(F.lit(10.0), F.lit(top_exponent))
    vals = df.select(x.alias("_h_x")).where(F.col("_h_x").isNotNull() & (F.col("_h_x") <= top))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, top).otherwise(F.pow(F.lit(10.0), i.cast(T.DoubleType()) * F.lit(step)))

    b0 = F.least(F.greatest(F.floor(F.log10("_h_x") / F.lit(step)) + 1, F.lit(1)), F.lit(bins))
    binned = vals.withColumn("_h_b0", b0).withColumn(
        "bin",
        F.when(F.col("_h_x") < edge(F.col("_h_b0") - 1), F.col("_h_b0") - 1)
         .when((F.col("_h_x") >= edge(F.col("_h_b0"))) & (F.col("_h_b0") < bins), F.col("_h_b0") + 1)
         .otherwise(F.col("_h_b0")).cast(T.IntegerType()),
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_col))
    spark = df.sparkSession
    spine = spark.range(1, bins + 1).select(F.col("id").cast(T.IntegerType()).alias("bin"))
    spine = spine.select("bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"))
    return (spine.join(counts, "bin", "left")
                 .select("bin", "lo", "hi", F.coalesce(F.col(count_col), F.lit(0)).cast(T.LongType()).alias(count_col)))


DESCRIBE_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max, one row per statistic.

    Quartiles are exact (see ``exact_quantiles``); ``DataFrame.summary`` would
    give approximate ones.  All columns are ranked in one distributed pass.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(T.DoubleType()).alias("v")) for c in columns
    ])).alias("cv")).select("cv.column", "cv.v")
    base = long.groupBy("column").agg(
        F.count("v").cast(T.DoubleType()).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quarts = quantile_columns(long, "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], ["column"])
    stats = base.join(quarts, "column", "left")
    sources = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    stack = ", ".join(f"'{s}', `{src}`" for s, src in zip(DESCRIBE_STATS, sources))
    tall = stats.selectExpr("column", f"stack({len(DESCRIBE_STATS)}, {stack}) AS (stat, value)")
    wide = tall.groupBy("stat").pivot("column", list(columns)).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in DESCRIBE_STATS]), F.col("stat"))
    return wide.select("stat", *[F.col(c).cast(T.DoubleType()).alias(c) for c in columns]).orderBy(order)


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per value of each column, long form: column_name, value (as text), count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.StringType()).alias("value")) for c in columns
    ])).alias("cv")).select("cv.column_name", "cv.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast(T.LongType()).alias(count_col))
