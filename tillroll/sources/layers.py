"""Bronze, silver and gold tables and CSV reports under one root folder.

Each write goes to a new version folder ``<root>/<table>/v<stamp>``; Spark's
job commit marks it complete with ``_SUCCESS``.  Readers take the newest
complete version, so a rerun replaces a table atomically (a half-written
version is never read) and nothing is ever appended to or deleted from a
version that readers may be using.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

LAYER_OF = {
    "transactions_concat": BRONZE,
    "transactions_clean": SILVER,
    "rfm_table": GOLD,
    "customer_segments": GOLD,
    "basket_rules": GOLD,
    "segment_summary": GOLD,
    "costed_lines": GOLD,
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a table, or None when there is none."""
    fs, base = _hadoop_path(spark, table_dir(root, name))
    if not fs.exists(base):
        return None
    versions = sorted(
        (st.getPath().getName() for st in fs.listStatus(base)
         if st.isDirectory() and st.getPath().getName().startswith("v")),
        reverse=True,
    )
    for v in versions:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir(root, name)}/{v}/_SUCCESS")
        if fs.exists(marker):
            return f"{table_dir(root, name)}/{v}"
    return None


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name``; returns the version path.

    ``sort_within`` orders rows inside each file, so Parquet row-group
    statistics let range filters on those columns skip row groups.
    """
    path = f"{table_dir(root, name)}/{_new_version()}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               optional: bool = False) -> DataFrame | None:
    """The current version of a table.  A missing optional table gives an empty frame
    when ``schema`` is known, otherwise None."""
    path = current_version(spark, root, name)
    if path is None:
        if not optional:
            raise FileNotFoundError(f"table {name!r} has no complete version under {root}")
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, root, name) is not None


def write_report(df: DataFrame, root: str, name: str) -> str:
    """Write a small report as one CSV file with a header.

    Fields holding the delimiter or a quote are quoted, with quotes doubled.
    Reports are top-k or per-column summaries, so one file is the right size.
    """
    path = f"{table_dir(root, 'reports')}/{name}/{_new_version()}"
    (df.coalesce(1).write.mode("errorifexists")
       .option("header", True).option("quote", '"').option("escape", '"')
       .csv(path))
    return path


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = current_version(spark, f"{table_dir(root, 'reports')}", name)
    if path is None:
        raise FileNotFoundError(f"report {name!r} has no complete version under {root}")
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


# --- keyed tables kept as a change log ------------------------------------------
#
# A streaming aggregate changes a few keys per micro-batch.  Rather than
# rewriting the whole table each time, every batch appends the changed keys
# (absolute values) as its own folder, and every ``compact_every`` batches a
# snapshot of the latest row per key is written.  Readers take the newest
# complete snapshot and the complete change folders after it.  A replayed
# batch writes the same values again under the same batch number, which
# changes nothing for readers.

def _complete_dirs(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(batch number, path) of complete ``b<batch>-<id>`` folders under base."""
    fs, path = _hadoop_path(spark, base)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("b")):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/_SUCCESS")
        if fs.exists(marker):
            out.append((int(name[1:].split("-", 1)[0]), f"{base}/{name}"))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, name: str, keys: list[str]) -> DataFrame | None:
    """Latest row per key of a change-log table, or None when nothing was written yet."""
    base = table_dir(root, name)
    snapshots = _complete_dirs(spark, f"{base}/snapshots")
    upto = snapshots[-1][0] if snapshots else -1
    paths = ([snapshots[-1][1]] if snapshots else []) + \
            [p for b, p in _complete_dirs(spark, f"{base}/changes") if b > upto]
    if not paths:
        return None
    from pyspark.sql import functions as F

    rows = spark.read.parquet(*paths)
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def append_changes(df: DataFrame, root: str, name: str, batch_id: int, keys: list[str],
                   compact_every: int = 50) -> None:
    """Append one batch of changed rows; every ``compact_every`` batches also write a snapshot."""
    from pyspark.sql import functions as F

    spark = df.sparkSession
    base = table_dir(root, name)
    tag = f"b{batch_id:020d}-{uuid.uuid4().hex[:8]}"
    df.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("errorifexists").parquet(
        f"{base}/changes/{tag}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        latest = read_latest(spark, root, name, keys)
        if latest is not None:
            latest.withColumn("_batch", F.lit(int(batch_id)).cast("long")).write.mode("errorifexists").parquet(
                f"{base}/snapshots/{tag}")


# --- append-only row sets ---------------------------------------------------------

def append_segment(df: DataFrame, root: str, name: str) -> str:
    """Add rows to an append-only table as one new segment folder; returns its path.

    The segment becomes visible atomically when Spark's job commit marks it
    complete, so readers see the table before or after the append, never in
    between.
    """
    path = f"{table_dir(root, name)}/segments/b{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_segments(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All complete segments of an append-only table (None, or empty with ``schema``, when there are none)."""
    paths = [p for _, p in _complete_dirs(spark, f"{table_dir(root, name)}/segments")]
    if not paths:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(*paths)
