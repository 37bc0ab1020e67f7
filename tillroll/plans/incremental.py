"""Incremental maintenance of the silver table and the RFM table.

New raw lines arrive in batches (here, one workbook sheet at a time).  A merge
cleans the batch, keeps only lines the silver table does not hold yet (an
anti-join on all eight line columns, nulls equal) and appends them as one new
segment of the silver table, so the table always equals cleaning the whole
history, merging a batch twice changes nothing, and a merge writes only what
it adds.  The RFM upsert recomputes only the customers the new lines touch
and appends their new rows to a keyed change log; customers never leave the
table, because a customer with a purchase keeps it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import HOME_COUNTRY, LINE_COLUMNS, SNAPSHOT
from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.rfm import RFM_COLUMNS, compute_rfm
from tillroll.plans.stages import layer_root
from tillroll.sources import layers
from tillroll.sources.tables import load_exclusions, read_invoice_lines, conform_lines, table_path

def _null_safe_anti(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"_r_{c}"])
    return left.join(r, cond, "left_anti")


def new_clean_lines(batch: DataFrame, silver: DataFrame | None, patterns: Sequence[str],
                    country: str = HOME_COUNTRY) -> DataFrame:
    """Distinct clean lines of a raw batch that the silver table does not hold yet."""
    fresh = clean_transactions(conform_lines(batch), patterns, country)
    if silver is None:
        return fresh
    # Equal lines have equal times, so only the batch's own time range of the silver table is read.
    ends = batch.agg(F.min("invoice_ts").cast("string"), F.max("invoice_ts").cast("string")).first()
    same_time = F.col("invoice_ts").isNull() | F.col("invoice_ts").between(*[F.lit(t).cast("timestamp_ntz") for t in ends])
    return _null_safe_anti(fresh, silver.where(same_time), LINE_COLUMNS)


def merge_into_silver(spark: SparkSession, batch: DataFrame, patterns: Sequence[str], root: str,
                      table: str = "transactions_clean", country: str = HOME_COUNTRY) -> DataFrame:
    """Merge one raw batch into an append-only silver table; returns the lines it added."""
    silver = layers.read_segments(spark, root, table)
    added = new_clean_lines(batch, silver, patterns, country)
    path = layers.append_segment(added, root, table)
    return spark.read.parquet(path)


def read_silver(spark: SparkSession, root: str, table: str = "transactions_clean") -> DataFrame:
    """All merged silver lines under ``root``."""
    return layers.read_segments(spark, root, table)


def recompute_touched(silver: DataFrame, added: DataFrame, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Fresh RFM rows for the customers that newly added silver lines touch."""
    touched = added.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return compute_rfm(silver.join(touched, "customer_id", "left_semi"), snapshot).select(*RFM_COLUMNS)


def upsert_rfm(spark: SparkSession, rfm_table: DataFrame, silver: DataFrame, added: DataFrame,
               snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """RFM table after new silver lines: touched customers recomputed, others kept as they are."""
    recomputed = recompute_touched(silver, added, snapshot)
    kept = rfm_table.join(recomputed.select("customer_id"), "customer_id", "left_anti")
    return kept.select(*RFM_COLUMNS).unionByName(recomputed)


def _sheet(spark: SparkSession, folder: str, sheet: str | None) -> DataFrame:
    raw = read_invoice_lines(spark, table_path(folder, "invoice_lines"))
    return raw.where(F.col("sheet").eqNullSafe(sheet))


def sheet_names(spark: SparkSession, folder: str) -> list[str | None]:
    """Names of all sheets that have lines, in ascending order, lines without a sheet first."""
    lines = read_invoice_lines(spark, table_path(folder, "invoice_lines"))
    return [r.sheet for r in lines.select("sheet").distinct().orderBy("sheet").collect()]


def merge_silver_batches(spark: SparkSession, folder: str, sheets: Sequence[str | None] | None = None) -> DataFrame:
    """Merge the sheets of a folder one at a time into a fresh incremental silver table."""
    root = f"{layer_root(spark, folder)}/incremental/{_dt.datetime.now():%Y%m%dT%H%M%S%f}"
    patterns = load_exclusions(spark, folder)
    for sheet in sheets or sheet_names(spark, folder) or [None]:
        merge_into_silver(spark, _sheet(spark, folder, sheet), patterns, root)
    return read_silver(spark, root)


def upsert_rfm_table(spark: SparkSession, folder: str, sheets: Sequence[str | None] | None = None,
                     snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """RFM table built from the first sheet, then upserted with each later sheet."""
    root = f"{layer_root(spark, folder)}/incremental/{_dt.datetime.now():%Y%m%dT%H%M%S%f}"
    patterns = load_exclusions(spark, folder)
    sheets = sheets or sheet_names(spark, folder) or [None]
    merge_into_silver(spark, _sheet(spark, folder, sheets[0]), patterns, root)
    layers.append_changes(compute_rfm(read_silver(spark, root), snapshot), root, "rfm_table", 0, ["customer_id"])
    for batch, sheet in enumerate(sheets[1:], start=1):
        added = merge_into_silver(spark, _sheet(spark, folder, sheet), patterns, root)
        changed = recompute_touched(read_silver(spark, root), added, snapshot)
        layers.append_changes(changed, root, "rfm_table", batch, ["customer_id"])
    return layers.read_latest(spark, root, "rfm_table", ["customer_id"]).select(*RFM_COLUMNS)
