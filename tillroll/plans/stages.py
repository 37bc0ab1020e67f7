"""The batch pipeline: ingest, RFM, segment, basket and summary stages.

Each stage reads what the previous one wrote (bronze -> silver -> gold), so a
run can restart from any stage after a stop.  Every table write is a new
version that replaces the old one atomically, so reruns replace rather than
append.  Stage timings go to the log and to a ``run_log`` table.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import (
    CHOSEN_K, HOME_COUNTRY, MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT, SEED, SNAPSHOT,
)
from tillroll.operators import baskets, rfm, segments
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.inputs import layer_root
from tillroll.plans.segmentation import kmeans_segments
from tillroll.sources import layers
from tillroll.sources.tables import conform_lines, load_exclusions, read_invoice_lines, table_path

_log = logging.getLogger(__name__)

STAGES = ("ingest", "rfm", "segment", "basket", "summary")
STAGE_TABLES = {
    "ingest": ("transactions_concat", "transactions_clean"),
    "rfm": ("rfm_table",),
    "segment": ("customer_segments",),
    "basket": ("basket_rules",),
    "summary": ("segment_summary",),
}


def ingest(spark: SparkSession, raw: DataFrame, patterns: Sequence[str], root: str,
           country: str = HOME_COUNTRY) -> DataFrame:
    """Write bronze (all raw lines, conformed) and silver (clean lines); return silver."""
    layers.write_table(conform_lines(raw), root, "transactions_concat")
    bronze = layers.read_table(spark, root, "transactions_concat")
    layers.write_table(clean_transactions(bronze, patterns, country), root, "transactions_clean",
                       sort_within=["invoice_ts"])
    return layers.read_table(spark, root, "transactions_clean")


def score(spark: SparkSession, root: str, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Score the silver customers and write ``rfm_table``."""
    silver = layers.read_table(spark, root, "transactions_clean")
    layers.write_table(rfm.rule_segments(silver, snapshot), root, "rfm_table")
    return layers.read_table(spark, root, "rfm_table")


def segment(spark: SparkSession, root: str, k: int = CHOSEN_K, seed: int = SEED, n_init: int = 10,
            scaler: str = "standard") -> DataFrame:
    """Cluster the RFM table with K-Means and write ``customer_segments``."""
    table = layers.read_table(spark, root, "rfm_table")
    segs = kmeans_segments(table, scaler=scaler, k=k, seed=seed, n_init=n_init)
    segs = segs.withColumn("monetary", F.col("monetary").cast(T.DoubleType()))
    layers.write_table(segs, root, "customer_segments")
    return layers.read_table(spark, root, "customer_segments")


def mine(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT,
         min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT) -> DataFrame:
    """Mine association rules from the silver purchase baskets and write them with their itemsets."""
    silver = layers.read_table(spark, root, "transactions_clean")
    basket_table = baskets.build_baskets(silver).cache()
    n = basket_table.count()
    # The rules read the itemsets three times; stored, they are mined once.
    layers.write_table(baskets.frequent_itemsets(basket_table, min_support, n_baskets=n), root, "basket_itemsets")
    basket_table.unpersist()
    itemsets = layers.read_table(spark, root, "basket_itemsets")
    layers.write_table(baskets.association_rules(itemsets, max(n, 1), min_confidence, min_lift), root, "basket_rules")
    return layers.read_table(spark, root, "basket_rules")


def summarize(spark: SparkSession, root: str) -> DataFrame:
    """Profile the K-Means segments and write ``segment_summary``."""
    segs = layers.read_table(spark, root, "customer_segments")
    summary = segments.segment_summary(segs, "cluster_label", revenue_type=T.DoubleType())
    layers.write_table(summary, root, "segment_summary")
    return layers.read_table(spark, root, "segment_summary")


def run_stage(spark: SparkSession, name: str, folder: str, root: str) -> None:
    """Run one named stage over a folder, writing under ``root``."""
    if name == "ingest":
        raw = read_invoice_lines(spark, table_path(folder, "invoice_lines"))
        ingest(spark, raw, load_exclusions(spark, folder), root)
    elif name == "rfm":
        score(spark, root)
    elif name == "segment":
        segment(spark, root)
    elif name == "basket":
        mine(spark, root)
    elif name == "summary":
        summarize(spark, root)
    else:
        raise ValueError(f"unknown stage {name!r}; use one of {', '.join(STAGES)} or 'all'")


def run_stages(spark: SparkSession, folder: str, root: str, stage: str = "all",
               start_from: str | None = None) -> DataFrame:
    """Run one stage, all stages, or all stages from ``start_from`` on; report what was written.

    Returns one row per written table: layer, table_name, rows.
    """
    if stage == "all":
        chosen = list(STAGES[STAGES.index(start_from):] if start_from else STAGES)
    elif stage in STAGES:
        chosen = [stage]
    else:
        raise ValueError(f"unknown stage {stage!r}; use one of {', '.join(STAGES)} or 'all'")
    report, timings = [], []
    for name in chosen:
        started = time.time()
        run_stage(spark, name, folder, root)
        elapsed = time.time() - started
        _log.info("stage %s finished in %.1f s", name, elapsed)
        timings.append((name, _dt.datetime.now().replace(microsecond=0), float(elapsed)))
        for table in STAGE_TABLES[name]:
            rows = layers.read_table(spark, root, table).count()
            report.append((layers.LAYER_OF[table], table, int(rows)))
    log = spark.createDataFrame(timings, "stage string, finished timestamp_ntz, seconds double")
    layers.write_table(log, root, "run_log")
    return spark.createDataFrame(report, "layer string, table_name string, rows bigint")


# The tables later stages read from each stage (the bronze table is read by none).
STAGE_OUTPUTS = {**STAGE_TABLES, "ingest": ("transactions_clean",)}


def ensure_stages(spark: SparkSession, folder: str, upto: str) -> str:
    """Run any stage up to ``upto`` whose tables are missing; returns the layer root."""
    root = layer_root(spark, folder)
    for name in STAGES[: STAGES.index(upto) + 1]:
        if not all(layers.table_exists(spark, root, t) for t in STAGE_OUTPUTS[name]):
            run_stage(spark, name, folder, root)
    return root


# --- jobs over a data folder -------------------------------------------------------

def ingest_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze and silver for a folder and return the silver lines."""
    root = layer_root(spark, folder)
    run_stage(spark, "ingest", folder, root)
    return layers.read_table(spark, root, "transactions_clean")


def rfm_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Score the silver customers and write the RFM table (silver built first if missing)."""
    root = ensure_stages(spark, folder, "ingest")
    run_stage(spark, "rfm", folder, root)
    return layers.read_table(spark, root, "rfm_table")


def segment_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the RFM table with K-Means and write customer segments."""
    root = ensure_stages(spark, folder, "rfm")
    run_stage(spark, "segment", folder, root)
    return layers.read_table(spark, root, "customer_segments")


def basket_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Mine rules from the silver baskets and write the rules table."""
    root = ensure_stages(spark, folder, "ingest")
    run_stage(spark, "basket", folder, root)
    return layers.read_table(spark, root, "basket_rules")


def segment_summary_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the K-Means segments and write the segment summary."""
    root = ensure_stages(spark, folder, "segment")
    run_stage(spark, "summary", folder, root)
    return layers.read_table(spark, root, "segment_summary")


def run_all_stages(spark: SparkSession, folder: str, stage: str = "all", start_from: str | None = None) -> DataFrame:
    """Run every stage (optionally from ``start_from`` on, after a stop), or one named stage,
    and report the tables written."""
    return run_stages(spark, folder, layer_root(spark, folder), stage, start_from)


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures over the fixed-centroid customer view, with the stored rule count.

    Rules are mined and stored first if that has not been done.  A folder in
    which no rule holds counts 0.
    """
    from tillroll.plans.inputs import clean_lines
    from tillroll.plans.segmentation import segments_fixed

    root = ensure_stages(spark, folder, "ingest")
    if not layers.table_exists(spark, root, "basket_rules"):
        run_stage(spark, "basket", folder, root)
    rules = layers.read_table(spark, root, "basket_rules", optional=True)
    return segments.overview_kpis(segments_fixed(clean_lines(spark, folder)), rules, "cluster_label")


def write_eda_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the null profile, country distribution and top-20 product reports as CSV."""
    from tillroll.plans import reports

    root = layer_root(spark, folder)
    made = {
        "data_quality": reports.null_profile(spark, folder),
        "country_distribution": reports.country_distribution(spark, folder),
        "top20_revenue": reports.top_products_by_revenue(spark, folder),
        "top20_quantity": reports.top_products_by_quantity(spark, folder),
    }
    rows = []
    for name, df in made.items():
        layers.write_report(df, root, name)
        rows.append((name, int(layers.read_report(spark, root, name).count())))
    return spark.createDataFrame(rows, "report string, rows bigint")
