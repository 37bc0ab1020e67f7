"""The inputs every job starts from: raw lines, and the silver layer of clean lines.

Jobs over clean lines read the silver table rather than re-cleaning the raw
lines each time.  The silver table lives under a layer root keyed by the data
folder and a signature of its input files (paths, sizes, modification
times), so it is built once per input and rebuilt when an input file
changes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import HOME_COUNTRY
from tillroll.operators.cleaning import clean_transactions
from tillroll.session import shared_dir
from tillroll.sources import layers
from tillroll.sources.tables import load_exclusions, load_lines, table_path

# Part of every layer's place; raise it when cleaning changes, so that stored layers are built anew.
LAYER_VERSION = 2

# Tables of more files than this are listed by Spark instead of file by file.
MOST_LISTED = 1000

SOURCE_TABLES = ("invoice_lines", "code_exclusions")


def source_signature(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> str:
    """Digest of the files behind the input tables: path, size and modification time.

    The driver asks for each file of a small table; the files of a large one
    are listed and digested by Spark.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{name}:missing")
            continue
        if fs.getContentSummary(path).getFileCount() > MOST_LISTED:
            parts.append(_digest_of_many(spark, table_path(folder, name)))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def _digest_of_many(spark: SparkSession, path: str) -> str:
    """One value for all files under a path; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    told = F.xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    return f"{path}:" + ":".join(map(str, files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(told)).first()))


def layer_root(spark: SparkSession, folder: str, signature: str | None = None) -> str:
    """Where the layers built from a data folder live.

    Under ``tillroll.layers.root`` when the session configuration names it,
    otherwise inside the shared checkpoint folder; in both cases keyed by the
    folder and the signature of its input files, so changed inputs get fresh
    layers.
    """
    configured = spark.conf.get("tillroll.layers.root", None)
    base = configured.rstrip("/") if configured else f"{shared_dir(spark).rstrip('/')}/tillroll-layers"
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{key}-v{LAYER_VERSION}-{signature or source_signature(spark, folder)}"


def stream_root(spark: SparkSession, folder: str, restarts: int = 0) -> str:
    """Where the streams over a data folder keep their progress: the same place when files are added.

    Each restart, for files that changed after they were read, has a place of its own.
    """
    return layer_root(spark, folder, f"streams-{restarts}" if restarts else "streams")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed raw lines, repeats kept, no text cleaning."""
    return load_lines(spark, folder)


def silver_table_name(country: str | None) -> str:
    """Name of the silver table for one country, or for all countries."""
    if country == HOME_COUNTRY:
        return "transactions_clean"
    if country is None:
        return "transactions_clean_all_countries"
    return "transactions_clean_" + hashlib.sha1(country.encode()).hexdigest()[:8]


def clean_lines(spark: SparkSession, folder: str, country: str | None = HOME_COUNTRY) -> DataFrame:
    """Distinct clean lines with revenue (the silver table), built once per input."""
    root = layer_root(spark, folder)
    name = silver_table_name(country)
    if not layers.table_exists(spark, root, name):
        silver = clean_transactions(raw_lines(spark, folder), load_exclusions(spark, folder), country=country)
        layers.write_table(silver, root, name, sort_within=["invoice_ts"])
    return layers.read_table(spark, root, name)
