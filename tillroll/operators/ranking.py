"""Exact ranks, running totals and quantiles without a single-task window.

A window with no PARTITION BY sorts everything in one task.  Here rows are
range-partitioned on the sort keys, sorted inside each partition and numbered
by position; the partition-level counts (at most partitions + groups rows) are
prefix-summed and added back.  The staged rows are checkpointed once, because
range bounds are sampled and positional ids must not change between the two
passes that read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import col_
from tillroll.session import cut_lineage


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lname, rname in pairs:
        cond = cond & left[lname].eqNullSafe(right[rname])
    return cond


def rank_rows(df: DataFrame, order_by: Sequence[str | Column], partition_by: Sequence[str] = (),
              rank_col: str = "rank", count_col: str | None = None,
              running_sum: tuple[str, str] | None = None, total_col: str | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number within ``partition_by`` groups, ordered by ``order_by``.

    ``order_by`` should be a total order inside each group (add a unique
    tie-break such as the customer id) when the numbering must be repeatable.
    ``count_col`` adds the group size.  ``running_sum=(value, name)`` adds the
    sum of ``value`` over the group's rows up to and including the row, and
    ``total_col`` the same sum over the whole group.
    """
    groups = list(partition_by)
    keys = [F.col(g) for g in groups] + [col_(o) for o in order_by]
    staged = (df.repartitionByRange(_partitions(df, num_partitions), *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_rk_pid", F.spark_partition_id())
                .withColumn("_rk_idx", F.monotonically_increasing_id()))
    staged = cut_lineage(staged)

    aggs = [F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_idx").alias("_rk_first")]
    if running_sum:
        aggs.append(F.sum(running_sum[0]).alias("_rk_psum"))
    stats = staged.groupBy("_rk_pid", *groups).agg(*aggs)
    before = Window.partitionBy(*groups).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_rk_offset", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
    if running_sum:
        stats = stats.withColumn("_rk_soffset", F.sum("_rk_psum").over(before))
    if running_sum and total_col:
        stats = stats.withColumn(total_col, F.sum("_rk_psum").over(Window.partitionBy(*groups)))
    if count_col:
        stats = stats.withColumn(count_col, F.sum("_rk_n").over(Window.partitionBy(*groups)))
    renamed = stats
    for i, g in enumerate(groups):
        renamed = renamed.withColumnRenamed(g, f"_rk_g{i}")
    pairs = [("_rk_pid", "_rk_pid")] + [(g, f"_rk_g{i}") for i, g in enumerate(groups)]
    right = renamed.withColumnRenamed("_rk_pid", "_rk_pid2")
    pairs = [("_rk_pid", "_rk_pid2")] + pairs[1:]
    joined = staged.join(right, _null_safe_on(staged, right, pairs), "inner")
    out = joined.withColumn(rank_col, (F.col("_rk_offset") + F.col("_rk_idx") - F.col("_rk_first") + 1).cast(T.LongType()))
    if running_sum:
        value, name = running_sum
        within = Window.partitionBy("_rk_pid", *groups).orderBy("_rk_idx").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(name, F.coalesce(F.col("_rk_soffset"), F.lit(0)) + F.sum(value).over(within))
    drop = [c for c in out.columns if c.startswith("_rk_")]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    partition_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position p (n - 1)).

    Returns ``partition_by..., p, value`` as doubles.  Equal values are counted
    before they are ordered, so a value that most rows share is one row, and
    no group's values are ever held in one task's memory.  Null values are
    ignored.
    """
    groups = list(partition_by)
    vals = df.select(*groups, F.col(value).cast(T.DoubleType()).alias("_q_v")).where(F.col("_q_v").isNotNull())
    counted = vals.groupBy(*groups, "_q_v").agg(F.count(F.lit(1)).alias("_q_c"))
    ranked = rank_rows(counted, ["_q_v"], groups, rank_col="_q_r", running_sum=("_q_c", "_q_to"),
                       total_col="_q_n", num_partitions=num_partitions)

    def at(position: Column) -> Column:
        """The value that stands at a position (from 0) of the ordered rows."""
        here = (position >= F.col("_q_to") - F.col("_q_c")) & (position < F.col("_q_to"))
        return F.max(F.when(here, F.col("_q_v")))

    found = []
    for p in probs:
        position = F.lit(float(p)) * (F.col("_q_n") - 1)
        below, above = at(F.floor(position)), at(F.ceil(position))
        found.append(F.struct(F.lit(float(p)).alias("p"), F.when(below == above, below).otherwise(
            below + F.max(position - F.floor(position)) * (above - below)).alias("value")))
    picked = ranked.groupBy(*groups).agg(F.array(*found).alias("_q"), F.count(F.lit(1)).alias("_q_rows"))
    return (picked.where("_q_rows > 0").select(*groups, F.explode("_q").alias("_q"))
                  .select(*groups, "_q.p", "_q.value"))


def quantile_columns(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per probability."""
    q = exact_quantiles(df, value, probs, partition_by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(n) for p, n in zip(probs, names)]
    if partition_by:
        return q.groupBy(*partition_by).agg(*aggs)
    return q.agg(*aggs)
