"""Streaming jobs over a data folder, run to completion on the data present.

Each job keeps its checkpoints and outputs under the folder's layer root, so
running it again resumes from the committed progress and reads only files
added since.  If a file has changed since it was read, the streams start afresh
under another layer root and read everything.  Lines of removed files stay in
the outputs; to drop them, start afresh under another layer root.
"""

from __future__ import annotations

from itertools import count
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.inputs import stream_root
from tillroll.sources.tables import load_exclusions, table_path
from tillroll.streaming import lines as streams


def _paths(root: str) -> dict[str, str]:
    return {
        "silver": f"{root}/streaming/transactions_clean",
        "silver_ckpt": f"{root}/streaming/_checkpoints/transactions_clean",
        "monthly_ckpt": f"{root}/streaming/_checkpoints/monthly_revenue",
        "rfm_ckpt": f"{root}/streaming/_checkpoints/customer_rfm",
        "gold": f"{root}/streaming",
    }


def _files_read(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    """Path and modification time of every file that a stream's source has taken up."""
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/sources/0")
    if not log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        return {}
    entry = F.from_json("value", "path string, timestamp bigint")
    rows = spark.read.text(log.toString()).where(F.col("value").startswith("{")).select(entry.alias("file")).distinct().collect()
    return {urlsplit(r.file.path).path: r.file.timestamp for r in rows}


def _current_paths(spark: SparkSession, folder: str, files: dict[str, int]) -> dict[str, str]:
    """The paths of the first stream over the folder that has read no file in another version."""
    for restarts in count():
        paths = _paths(stream_root(spark, folder, restarts))
        read = _files_read(spark, paths["silver_ckpt"])
        if all(read.get(path, time) == time for path, time in files.items()):
            return paths


def run_clean_stream(spark: SparkSession, folder: str) -> dict[str, str]:
    """Bring the streamed silver table of a folder up to date; returns the stream paths."""
    lines = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, "invoice_lines"))
    store = lines.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, listed = {}, store.listFiles(lines, True)
    while listed.hasNext():
        file = listed.next()
        files[urlsplit(file.getPath().toUri().toString()).path] = file.getModificationTime()
    paths = _current_paths(spark, folder, files)
    # The table is one file, or a folder of part files as Spark writes it.
    source, names = (lines.toString(), "*.parquet") if store.getFileStatus(lines).isDirectory() else (folder, lines.getName())
    query = streams.clean_line_stream(spark, source, paths["silver"], paths["silver_ckpt"],
                                      load_exclusions(spark, folder), file_glob=names)
    query.awaitTermination()
    return paths


def stream_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw-to-silver stream over a folder and return the silver lines."""
    paths = run_clean_stream(spark, folder)
    return spark.read.schema(streams.SILVER_SCHEMA).parquet(paths["silver"])


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly revenue stream on the streamed silver lines and return its rows."""
    paths = run_clean_stream(spark, folder)
    streams.monthly_revenue_stream(spark, paths["silver"], paths["gold"], paths["monthly_ckpt"]).awaitTermination()
    return streams.read_state(spark, paths["gold"], "monthly_revenue", streams.MONTHLY_SCHEMA).select(
        "month_end", "revenue", "orders")


def stream_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer RFM stream on the streamed silver lines and return customers with a purchase."""
    paths = run_clean_stream(spark, folder)
    streams.customer_rfm_stream(spark, paths["silver"], paths["gold"], paths["rfm_ckpt"]).awaitTermination()
    state = streams.read_state(spark, paths["gold"], "customer_rfm_state", streams.CUSTOMER_SCHEMA)
    return state.where(F.col("frequency") > 0).select("customer_id", "last_purchase_ts", "frequency", "monetary")
