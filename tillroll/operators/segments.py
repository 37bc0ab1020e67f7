"""Segment profiling: summaries, shares, box plots, crosstabs, per-segment rankings.

Every function takes the label column as a parameter, so it works on K-Means
cluster labels and on rule segments alike.  Results have one row per label
(or label and measure), so windows over them run on a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import RULE_SEGMENTS, TIERS
from tillroll.functions.columns import pct, tier_rank
from tillroll.operators.distributions import equal_width_histogram
from tillroll.operators.ranking import quantile_columns, rank_rows
from tillroll.operators.sales import purchases

METRICS = ("recency", "frequency", "monetary")


def with_tier_rank(labels: DataFrame, label: str) -> DataFrame:
    """Add ``tier_rank``: position among the value tiers, then 7, 8, ... for other labels by name."""
    pos = tier_rank(label)
    others = Window.partitionBy(pos == 0).orderBy(F.col(label))
    return labels.withColumn(
        "tier_rank",
        F.when(pos > 0, pos).otherwise(F.lit(len(TIERS)) + F.dense_rank().over(others)).cast(T.IntegerType()),
    )


def order_segments(df: DataFrame, label: str = "cluster_label") -> DataFrame:
    """Distinct labels present with their tier rank, best tier first."""
    return with_tier_rank(df.select(label).where(F.col(label).isNotNull()).distinct(), label).orderBy("tier_rank")


def segment_summary(df: DataFrame, label: str = "segment", revenue_type: T.DataType = T.DecimalType(38, 3)) -> DataFrame:
    """Size, mean R/F/M, median and total monetary, customer and revenue shares per label."""
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("customers"),
        F.avg(F.col("recency").cast(T.DoubleType())).alias("recency_mean"),
        F.avg(F.col("frequency").cast(T.DoubleType())).alias("frequency_mean"),
        F.avg(F.col("monetary")).cast(T.DoubleType()).alias("monetary_mean"),
        F.sum("monetary").alias("_rev"),
    )
    median = quantile_columns(df, "monetary", [0.5], ["monetary_median"], [label])
    per = per.join(median, label, "left")
    everything = Window.partitionBy()
    per = with_tier_rank(per, label)
    return per.select(
        label, "tier_rank", "customers",
        pct(F.col("customers"), F.sum("customers").over(everything)).alias("customer_pct"),
        "recency_mean", "frequency_mean", "monetary_mean", "monetary_median",
        F.col("_rev").cast(revenue_type).alias("revenue_total"),
        pct(F.col("_rev").cast(T.DoubleType()), F.sum(F.col("_rev").cast(T.DoubleType())).over(everything)).alias("revenue_pct"),
    )


def segment_shares(summary: DataFrame, label: str = "cluster_label") -> DataFrame:
    """Customer and revenue shares per label in long form."""
    return summary.selectExpr(
        f"`{label}`",
        "stack(2, '% of customers', customer_pct, '% of revenue', revenue_pct) AS (measure, value)")


def _metrics_long(df: DataFrame, label: str, metrics: Sequence[str] = METRICS) -> DataFrame:
    return df.select(label, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast(T.DoubleType()).alias("v")) for m in metrics
    ])).alias("mv")).select(label, "mv.metric", "mv.v")


def segment_box_stats(df: DataFrame, label: str = "cluster_label") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per label and metric."""
    long = _metrics_long(df, label)
    quarts = quantile_columns(long, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], [label, "metric"])
    fences = quarts.select(label, "metric", "q1", "median", "q3",
                           (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                           (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    # One fence row per label and metric.  A value beyond the whiskers is one beyond the fences.
    v, joined = F.col("v"), long.join(F.broadcast(fences), [label, "metric"])
    return joined.groupBy(label, "metric", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).cast(T.LongType()).alias("outliers"))


def segment_score_means(df: DataFrame, label: str = "cluster_label") -> DataFrame:
    """Mean R, F and M scores per label (snake-plot data)."""
    return df.groupBy(label).agg(
        F.avg("r_score").cast(T.DoubleType()).alias("r_mean"),
        F.avg("f_score").cast(T.DoubleType()).alias("f_mean"),
        F.avg("m_score").cast(T.DoubleType()).alias("m_mean"),
    )


def z_across(df: DataFrame, col: str, out: str) -> DataFrame:
    """z-score of a column across the rows (population std; 0 when the spread is 0)."""
    everything = Window.partitionBy()
    sd = F.stddev_pop(col).over(everything)
    return df.withColumn(out, F.when(sd > 0, (F.col(col) - F.avg(col).over(everything)) / sd).otherwise(F.lit(0.0)))


def segment_means(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(
        F.avg(F.col("recency").cast(T.DoubleType())).alias("recency_mean"),
        F.avg(F.col("frequency").cast(T.DoubleType())).alias("frequency_mean"),
        F.avg(F.col("monetary")).cast(T.DoubleType()).alias("monetary_mean"),
    )


def segment_z_profile(df: DataFrame, label: str = "cluster_label") -> DataFrame:
    """Label means of R, F, M and their z-scores across labels."""
    out = segment_means(df, label)
    for m in METRICS:
        out = z_across(out, f"{m}_mean", f"z_{m}")
    return out


def segment_crosstab(df: DataFrame, label: str = "cluster_label", segment: str = "segment",
                     segments: Sequence[str] = RULE_SEGMENTS) -> DataFrame:
    """Customers per (label, rule segment), zero-filled, with percentages of the label's row."""
    counts = df.groupBy(label, segment).agg(F.count(F.lit(1)).alias("_c"))
    labels = df.select(label).distinct()
    spine = labels.select(label, F.explode(F.array(*[F.lit(s) for s in segments])).alias(segment))
    filled = spine.join(counts, [label, segment], "left").withColumn(
        "customers", F.coalesce(F.col("_c"), F.lit(0)).cast(T.LongType()))
    row_total = F.sum("customers").over(Window.partitionBy(label))
    return filled.select(label, segment, "customers", pct(F.col("customers"), row_total).alias("row_pct"))


def label_products(lines: DataFrame, customers: DataFrame, label: str) -> DataFrame:
    """Purchase revenue per (label, description) for customers carrying a label.

    Lines are first summed per (customer, description), so a customer with a
    huge share of the lines contributes one row per product to the join.
    """
    per_customer = (purchases(lines).where(F.col("description").isNotNull())
                    .groupBy("customer_id", "description").agg(F.sum("revenue").alias("_rev")))
    joined = per_customer.join(customers.select("customer_id", label), "customer_id", "inner")
    return joined.groupBy(label, "description").agg(F.sum("_rev").alias("revenue"))


def top_products_per_segment(lines: DataFrame, customers: DataFrame, label: str = "cluster_label",
                             n: int = 10) -> DataFrame:
    """Top n products by purchase revenue within each label, revenue rounded half-even to cents."""
    per = label_products(lines, customers, label)
    order = Window.partitionBy(label).orderBy(F.col("revenue").desc(), F.col("description").asc())
    ranked = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(label, F.col("rank").cast(T.IntegerType()).alias("rank"), "description",
                         F.bround("revenue", 2).cast(T.DecimalType(38, 2)).alias("revenue"))


def top_products_matrix(top: DataFrame, label: str = "cluster_label",
                        labels: Sequence[str] = TIERS) -> DataFrame:
    """Top products as a rank-by-label grid: one row per rank, one column per tier label.

    The columns are the given labels in tier order, so the schema does not
    depend on which labels the data holds; an absent label gives nulls.
    """
    return (top.groupBy("rank").pivot(label, list(labels))
               .agg(F.first("description"))
               .orderBy("rank"))


def overview_kpis(customers: DataFrame, rules: DataFrame | None, label: str = "cluster_label") -> DataFrame:
    """Customers, net revenue, revenue per customer, labels, and rules (0 without a rules table)."""
    agg = customers.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("customers"),
        F.sum("monetary").cast(T.DecimalType(38, 3)).alias("revenue"),
        F.count_distinct(label).cast(T.LongType()).alias("segments"),
    )
    rule_count = (rules.agg(F.count(F.lit(1)).cast(T.LongType()).alias("rules")) if rules is not None
                  else customers.sparkSession.range(1).select(F.lit(0).cast(T.LongType()).alias("rules")))
    return agg.crossJoin(F.broadcast(rule_count)).select(
        "customers", "revenue",
        F.try_divide(F.col("revenue").cast(T.DoubleType()), F.col("customers").cast(T.DoubleType())).alias("revenue_per_customer"),
        "segments", "rules")


def segment_drilldown(lines: DataFrame, customers: DataFrame, chosen: str = "Champions",
                      label: str = "cluster_label", top: int = 15) -> DataFrame:
    """One label's KPIs, its customers by monetary, and its top products, as one long table."""
    members = customers.where(F.col(label) == F.lit(chosen))
    kpi = members.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n"),
        F.avg(F.col("recency").cast(T.DoubleType())).alias("v1"),
        F.avg(F.col("frequency").cast(T.DoubleType())).alias("v2"),
        F.avg(F.col("monetary")).cast(T.DoubleType()).alias("v3"),
    ).select(F.lit("kpi").alias("kind"), F.lit(None).cast(T.LongType()).alias("rank"),
             F.lit(None).cast(T.StringType()).alias("name"), "n", "v1", "v2", "v3")
    per = label_products(lines, members, label).where(F.col(label) == F.lit(chosen))
    best = per.orderBy(F.col("revenue").desc(), F.col("description").asc()).limit(top)
    products = best.select(
        F.lit("product").alias("kind"),
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("description").asc())).cast(T.LongType()).alias("rank"),
        F.col("description").alias("name"), F.lit(None).cast(T.LongType()).alias("n"),
        F.col("revenue").cast(T.DoubleType()).alias("v1"),
        F.lit(None).cast(T.DoubleType()).alias("v2"), F.lit(None).cast(T.DoubleType()).alias("v3"))
    ranked = rank_rows(members.select("customer_id", "monetary"),
                       [F.col("monetary").desc(), F.col("customer_id").asc()], rank_col="rank")
    people = ranked.select(
        F.lit("customer").alias("kind"), F.col("rank").cast(T.LongType()).alias("rank"),
        F.col("customer_id").cast(T.StringType()).alias("name"), F.lit(None).cast(T.LongType()).alias("n"),
        F.col("monetary").cast(T.DoubleType()).alias("v1"),
        F.lit(None).cast(T.DoubleType()).alias("v2"), F.lit(None).cast(T.DoubleType()).alias("v3"))
    return kpi.unionByName(products).unionByName(people)


def segment_customers(customers: DataFrame, chosen: str | None = None, label: str = "cluster_label") -> DataFrame:
    """The customers of one label, or of all, ranked within it by monetary value."""
    members = customers if chosen is None else customers.where(F.col(label) == F.lit(chosen))
    ranked = rank_rows(members, [F.col("monetary").desc(), F.col("customer_id").asc()], [label], rank_col="rank")
    return ranked.select(label, "rank", "customer_id", "recency", "frequency", "monetary", "rfm_score", "segment")


def segment_histograms(df: DataFrame, label: str = "cluster_label", bins: int = 40) -> DataFrame:
    """Per label and metric, customers per equal-width bin between the label's min and max."""
    long = _metrics_long(df, label)
    return equal_width_histogram(long, "v", bins, [label, "metric"], count_col="customers")
