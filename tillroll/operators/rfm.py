"""Recency, frequency and monetary value per customer, quintile scores and rule segments."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import SNAPSHOT
from tillroll.functions.columns import days_since, is_purchase, quintile_bin
from tillroll.operators.ranking import rank_rows

RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")
SCORED_COLUMNS = RFM_COLUMNS + ("r_score", "f_score", "m_score", "rfm_score")
SEGMENTED_COLUMNS = SCORED_COLUMNS + ("segment",)


def customer_activity(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per customer: latest purchase time, distinct purchase invoices and net revenue.

    One aggregation over clean lines.  Lines without a customer are left out.
    Customers with only returns keep ``frequency = 0`` here.
    """
    purchase = is_purchase()
    return (lines.where(F.col("customer_id").isNotNull())
                 .groupBy(*by, "customer_id")
                 .agg(F.max(F.when(purchase, F.col("invoice_ts"))).alias("last_purchase_ts"),
                      F.count_distinct(F.when(purchase, F.col("invoice"))).alias("frequency"),
                      F.sum("revenue").alias("monetary")))


def lines_before(lines: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """What each of several snapshot dates knows: a ``snapshot`` column, with the lines before that day.

    Lines are first summed up per customer, invoice and period between the
    dates, so that only these sums are repeated for the later dates.
    """
    known = F.filter(F.array(*[F.lit(d) for d in sorted(dates)]),
                     lambda d: F.col("invoice_ts") < d.cast(T.TimestampNTZType()))
    per = (lines.groupBy("customer_id", "invoice", known.alias("_known"))
                .agg(F.max("invoice_ts").alias("invoice_ts"), F.sum("revenue").alias("revenue")))
    return per.select(F.explode("_known").alias("snapshot"), "customer_id", "invoice", "invoice_ts", "revenue")


def compute_rfm(lines: DataFrame, snapshot: _dt.date | Column = SNAPSHOT, by: Sequence[str] = ()) -> DataFrame:
    """Recency (floored days to the snapshot), frequency and net monetary per customer.

    Recency and frequency come from purchases; monetary nets returns off and can
    be negative.  Customers with only returns are dropped.  ``by`` scores
    customers separately within each value of those columns; ``snapshot`` may
    be one of them.
    """
    activity = customer_activity(lines, by).where(F.col("frequency") > 0)
    return activity.select(
        *by,
        F.col("customer_id"),
        days_since("last_purchase_ts", snapshot).alias("recency"),
        F.col("frequency").cast(T.LongType()).alias("frequency"),
        F.col("monetary").cast(T.DecimalType(38, 3)).alias("monetary"),
    )


def score_quintiles(rfm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Equal-count scores 1..5 for recency (reversed), frequency and monetary.

    Each measure is ranked ascending with ties broken by customer id, and the
    position is cut into five equal-count bins (not ``ntile``: for seven
    customers the sizes are 2, 1, 1, 1, 2).  The three measures are ranked in
    one distributed pass over the unpivoted values.
    """
    by = list(by)
    value = T.DecimalType(38, 3)
    long = rfm.select(
        *by, "customer_id",
        F.explode(F.array(
            F.struct(F.lit("r").alias("measure"), F.col("recency").cast(value).alias("v")),
            F.struct(F.lit("f").alias("measure"), F.col("frequency").cast(value).alias("v")),
            F.struct(F.lit("m").alias("measure"), F.col("monetary").cast(value).alias("v")),
        )).alias("mv"),
    ).select(*by, "customer_id", "mv.measure", "mv.v")
    ranked = rank_rows(long, ["v", "customer_id"], [*by, "measure"], rank_col="pos", count_col="n")
    bins = ranked.select(*by, "customer_id", "measure", quintile_bin("pos", "n").alias("bin"))
    scores = bins.groupBy(*by, "customer_id").agg(
        (6 - F.max(F.when(F.col("measure") == "r", F.col("bin")))).cast(T.IntegerType()).alias("r_score"),
        F.max(F.when(F.col("measure") == "f", F.col("bin"))).cast(T.IntegerType()).alias("f_score"),
        F.max(F.when(F.col("measure") == "m", F.col("bin"))).cast(T.IntegerType()).alias("m_score"),
    )
    joined = rfm.join(scores, [*by, "customer_id"], "inner")
    return joined.select(
        *by, *RFM_COLUMNS, "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
    )


def rule_segment(r: str = "r_score", f: str = "f_score"):
    """First match wins: Champions, Loyal, At Risk, Lost, otherwise Hibernating."""
    rc, fc = F.col(r), F.col(f)
    return (F.when((rc >= 4) & (fc >= 4), "Champions")
             .when((rc >= 3) & (fc >= 3), "Loyal")
             .when((rc <= 2) & (fc >= 3), "At Risk")
             .when((rc == 1) & (fc == 1), "Lost")
             .otherwise("Hibernating"))


def assign_rule_segments(scored: DataFrame) -> DataFrame:
    return scored.withColumn("segment", rule_segment())


def rule_segments(lines: DataFrame, snapshot: _dt.date | Column = SNAPSHOT, by: Sequence[str] = ()) -> DataFrame:
    """Clean lines to scored customers with their rule segment."""
    return assign_rule_segments(score_quintiles(compute_rfm(lines, snapshot, by), by))


def segment_transitions(lines: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Customers who moved from one rule segment to another between consecutive snapshots.

    Everything known before a date counts at it, and at the last date all
    lines.  Customers without purchases at the previous date come from 'New'.
    ``row_pct`` is the share among the customers of the same origin.
    """
    *earlier, last = sorted(dates)
    known = lines_before(lines, earlier).unionByName(
        lines.select(F.lit(last).alias("snapshot"), "customer_id", "invoice", "invoice_ts", "revenue"))
    scored = rule_segments(known, F.col("snapshot"), by=["snapshot"])
    # Purchases are never forgotten, so a customer's previous row is the previous snapshot.
    history = Window.partitionBy("customer_id").orderBy("snapshot")
    moves = scored.select("snapshot", F.coalesce(F.lag("segment").over(history), F.lit("New")).alias("segment_from"),
                          F.col("segment").alias("segment_to"))
    counts = (moves.where(F.col("snapshot") > min(dates)).groupBy("snapshot", "segment_from", "segment_to")
                   .agg(F.count(F.lit(1)).alias("customers")))
    origin = F.sum("customers").over(Window.partitionBy("snapshot", "segment_from"))
    return counts.withColumn("row_pct", F.col("customers") * 100.0 / origin)
