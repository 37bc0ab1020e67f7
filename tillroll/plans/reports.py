"""Data-quality, sales and RFM report jobs over a data folder.

Each job takes ``(spark, folder)``, reads the folder's ``invoice_lines`` (and
``code_exclusions`` where lines are cleaned) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import SNAPSHOT
from tillroll.operators import cleaning, distributions, quality, rfm, sales, segments
from tillroll.plans.inputs import clean_lines, layer_root, raw_lines
from tillroll.sources import layers
from tillroll.sources.tables import conform_lines, load_exclusions, read_invoice_lines, table_path


# --- raw-line quality ------------------------------------------------------

def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, time range and exact distinct invoices, codes, customers and countries of the raw lines."""
    return quality.dataset_overview(raw_lines(spark, folder))


def approx_dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The raw-line profile with HyperLogLog distinct counts (about 1% error) for very large inputs."""
    return quality.dataset_overview(raw_lines(spark, folder), approximate=True)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and percentage of each raw line column."""
    return quality.null_profile(raw_lines(spark, folder))


def invalid_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with non-positive quantity, non-positive price, or a return invoice."""
    return quality.invalid_line_counts(raw_lines(spark, folder))


def country_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with the most net revenue, with line counts and revenue share."""
    return quality.country_distribution(raw_lines(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning step, from raw lines to distinct clean lines."""
    return cleaning.cleaning_funnel(raw_lines(spark, folder), load_exclusions(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The silver table: distinct clean home-country lines with revenue."""
    return clean_lines(spark, folder)


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that break the ingest schema, with the first rule each breaks.

    They are stored as table ``quarantined_lines``; the valid lines are
    cleaned into ``transactions_clean_valid``.
    """
    raw, root = read_invoice_lines(spark, table_path(folder, "invoice_lines")), layer_root(spark, folder)
    layers.write_table(cleaning.quarantine_invalid_lines(raw), root, "quarantined_lines")
    valid = cleaning.clean_transactions(conform_lines(cleaning.valid_lines(raw)), load_exclusions(spark, folder))
    layers.write_table(valid, root, "transactions_clean_valid", sort_within=["invoice_ts"])
    return layers.read_table(spark, root, "quarantined_lines")


# --- sales -------------------------------------------------------------------

def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue and distinct orders per month, empty months filled with zero."""
    return sales.monthly_trends(clean_lines(spark, folder))


def revenue_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue per month number, pooled over years."""
    return sales.revenue_by_month_of_year(clean_lines(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue per weekday, Monday first, always seven rows."""
    return sales.revenue_by_weekday(clean_lines(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the most purchase revenue."""
    return sales.top_products(clean_lines(spark, folder), "revenue", 20)


def top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the most units purchased."""
    return sales.top_products(clean_lines(spark, folder), "quantity", 20, out="units")


def returns_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase and return lines and value, with return rates by lines and by value."""
    return sales.returns_summary(clean_lines(spark, folder))


def monthly_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Returned value as a percentage of purchase revenue, month by month."""
    return sales.monthly_return_rate(clean_lines(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines with the purchase they go back to and the days in between."""
    return sales.match_returns(clean_lines(spark, folder))


def product_return_rates(spark: SparkSession, folder: str, min_units: int = 100) -> DataFrame:
    """Returned units and value of each product as a share of sales, for products that sell."""
    return sales.product_return_rates(clean_lines(spark, folder), min_units)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase month cohort buying in each later month."""
    return sales.cohort_retention(clean_lines(spark, folder))


def customer_purchase_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase invoices and gross purchase revenue per customer."""
    return sales.customer_purchase_stats(clean_lines(spark, folder))


def invoice_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stock codes and total units per purchase invoice."""
    return sales.invoice_sizes(clean_lines(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue share over customers ranked best first, and the top fifth's share."""
    return sales.revenue_concentration(sales.customer_purchase_stats(clean_lines(spark, folder)))


def describe_invoice_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of invoice sizes."""
    return distributions.describe_numeric(sales.invoice_sizes(clean_lines(spark, folder)), ["lines", "items"])


def frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per equal-width bin of purchase invoices, 50 bins."""
    stats = sales.customer_purchase_stats(clean_lines(spark, folder))
    return distributions.equal_width_histogram(stats, "invoices", 50, count_col="customers")


def monetary_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per log-spaced bin of gross purchase revenue, 1 to one million."""
    stats = sales.customer_purchase_stats(clean_lines(spark, folder))
    return distributions.log_histogram(stats, "revenue", 49, 6.0, count_col="customers")


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase invoices per equal-width bin of distinct products, clipped at 100."""
    sizes = sales.invoice_sizes(clean_lines(spark, folder))
    return distributions.equal_width_histogram(sizes, "lines", 50, count_col="invoices", clip_max=100)


# --- RFM -----------------------------------------------------------------------

def compute_rfm(spark: SparkSession, folder: str, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Recency, frequency and net monetary value per customer at the snapshot."""
    return rfm.compute_rfm(clean_lines(spark, folder), snapshot)


def score_quintiles(spark: SparkSession, folder: str, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Equal-count R, F and M scores 1 to 5 per customer, and their three-digit code."""
    return rfm.score_quintiles(rfm.compute_rfm(clean_lines(spark, folder), snapshot))


def rule_segments(spark: SparkSession, folder: str, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Scored customers with their rule-based RFM segment."""
    return rfm.rule_segments(clean_lines(spark, folder), snapshot)


def rule_segment_summary(spark: SparkSession, folder: str, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """Customers, means, median and revenue shares per rule segment."""
    return segments.segment_summary(rfm.rule_segments(clean_lines(spark, folder), snapshot), "segment")


def score_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per value of each score and per rule segment."""
    scored = rfm.rule_segments(clean_lines(spark, folder))
    return distributions.value_counts(scored, ["r_score", "f_score", "m_score", "segment"], count_col="customers")


def rfm_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per equal-width bin of recency, frequency and monetary, 60 bins each."""
    table = rfm.compute_rfm(clean_lines(spark, folder))
    long = table.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in segments.METRICS
    ])).alias("mv")).select("mv.metric", "mv.v")
    return distributions.equal_width_histogram(long, "v", 60, ["metric"], count_col="customers")


def approx_rfm_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error well under 1%) from mergeable sketches."""
    table = rfm.compute_rfm(clean_lines(spark, folder))
    probs = [0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8]
    arr = F.array(*[F.lit(p) for p in probs])
    parts = []
    for m in segments.METRICS:
        q = table.agg(F.percentile_approx(F.col(m).cast("double"), arr, accuracy).alias("qs"))
        parts.append(q.select(F.lit(m).alias("metric"),
                              F.explode(F.arrays_zip(arr.alias("p"), F.col("qs").alias("value"))).alias("pv")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("pv.p").alias("p"), F.col("pv.value").alias("value"))


def country_rule_segments(spark: SparkSession, folder: str, snapshot: _dt.date = SNAPSHOT) -> DataFrame:
    """RFM scores and rule segments for every country at once, each among its own customers."""
    lines = clean_lines(spark, folder, country=None)
    scored = rfm.rule_segments(lines, snapshot, by=["country"])
    return scored.select("country", "customer_id", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score", "segment")


def segment_migration(spark: SparkSession, folder: str, before: _dt.date = _dt.date(2022, 12, 10),
                      after: _dt.date = SNAPSHOT) -> DataFrame:
    """Customers per (segment a year earlier, segment now); 'New' when absent earlier."""
    lines = clean_lines(spark, folder)
    cutoff = F.lit(_dt.datetime(before.year, before.month, before.day)).cast("timestamp_ntz")
    earlier = rfm.rule_segments(lines.where(F.col("invoice_ts") < cutoff), before)
    now = rfm.rule_segments(lines, after)
    moved = now.select("customer_id", F.col("segment").alias("segment_after")).join(
        earlier.select("customer_id", F.col("segment").alias("segment_before")), "customer_id", "left")
    return (moved.groupBy(F.coalesce("segment_before", F.lit("New")).alias("segment_before"), "segment_after")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


QUARTERS = [_dt.date(2022 + (month - 1) // 12, (month - 1) % 12 + 1, 10) for month in range(3, 25, 3)]


def rfm_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between rule segments from one quarterly snapshot to the next."""
    return rfm.segment_transitions(clean_lines(spark, folder), QUARTERS)


def segment_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchase revenue and orders per rule segment, months filled with zero."""
    lines = clean_lines(spark, folder)
    seg = rfm.rule_segments(lines).select("customer_id", "segment")
    per_invoice = (sales.purchases(lines)
                   .groupBy("customer_id", sales.month_end().alias("month_end"), "invoice")
                   .agg(F.sum("revenue").alias("_rev")))
    joined = per_invoice.join(seg, "customer_id", "inner")
    per = joined.groupBy("segment", "month_end").agg(F.sum("_rev").alias("_rev"),
                                                     F.count_distinct("invoice").alias("_orders"))
    spine = seg.select("segment").distinct().crossJoin(F.broadcast(sales.month_spine(lines)))
    return (spine.join(per, ["segment", "month_end"], "left")
                 .select("segment", "month_end",
                         F.coalesce(F.col("_rev"), F.lit(0)).cast(sales.MONEY).alias("revenue"),
                         F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders")))
