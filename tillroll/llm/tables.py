"""Reading input tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import cut_lineage, shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept where every executor can read them."""
    return cut_lineage(df)


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within the block, the session's setting ``name`` has this value."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def stored_by(df: DataFrame, key: str, least_parts: int = 1) -> Iterator[DataFrame]:
    """The rows, stored in the shared folder so that joins on ``key`` need not move them.

    There are as many parts as shuffles have, or ``least_parts`` if that is more.
    They can be read inside the ``with`` block; afterwards the catalog no longer knows them.
    """
    spark, name = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), least_parts)
    df.repartition(parts, key).write.bucketBy(parts, key).option("path", f"{shared_dir(spark)}/{name}").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"drop table {name}")


def join_counted(rows: DataFrame, counts: DataFrame, keys: list[str], count: str, least: int = 10_000) -> DataFrame:
    """``rows`` joined with ``counts``, which holds each key once with its number of rows as ``count``.

    The rows of a common key are dealt to many tasks.  A key is common if it
    has at least ``least`` rows and over a thousandth of all counted ones, so
    there are fewer than a thousand such keys to tell every task about.
    ``counts`` is read several times.
    """
    total = counts.agg(F.sum(count)).first()[0] or 0
    limit = max(least, total // 1000 + 1)
    common = counts.where(F.col(count) >= limit).select(*keys, F.lit(True).alias("common"))
    if not common.head(1):
        return rows.join(counts, keys)
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.when(F.col("common"), F.pmod(F.xxhash64(*rows.columns), F.lit(shares))).otherwise(0)
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn("share", share.cast("int")).drop("common")
    each = F.when(F.col(count) >= limit, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(counts.withColumn("share", F.explode(each)), [*keys, "share"]).drop("share")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while a column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def label_sample(labels: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` labelled documents: ``id`` and ``good`` (of quality and not toxic).

    The choice is by a hash of the id, so it is the same in every run.  A
    document with several labels is good if all of them say so; rows without
    an id or a label are left out.
    """
    good = F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    told = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
    return told.groupBy(F.col(id_col).alias("id")).agg(good.alias("good")).orderBy(F.xxhash64("id"), "id").limit(most)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a numeric column, by ever finer histograms.

    Each round reads one row per histogram cell, however many rows there are.
    """
    rows = df.select(F.col(column).cast("double").alias("x")).where("x is not null")
    low, high = rows.agg(F.min("x"), F.max("x")).first()
    while low < high:
        width = (high - low) / 1024
        cells = rows.where(F.col("x").between(low, high)).groupBy(F.floor((F.col("x") - low) / width).alias("cell"))
        for cell in sorted(cells.agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect(), reverse=True):
            if k <= cell.n:
                break
            k -= cell.n
        low, high = cell.low, cell.high
    return low
