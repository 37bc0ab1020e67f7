"""Sales trends, product rankings, returns and customer concentration over clean lines.

Purchases are clean lines whose invoice does not start with C; returns are the
rest.  Monthly series are dense: every month from the first to the last
purchase month appears, labelled by its last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import WEEKDAY_NAMES
from tillroll.functions.columns import is_purchase, is_return, month_end, pct
from tillroll.operators.ranking import rank_rows

MONEY = T.DecimalType(38, 3)


def purchases(lines: DataFrame) -> DataFrame:
    return lines.where(is_purchase())


def month_spine(lines: DataFrame) -> DataFrame:
    """month_end of every month from the first to the last purchase month."""
    bounds = purchases(lines).agg(F.min(month_end()).alias("_first"), F.max(month_end()).alias("_last"))
    starts = F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))
    return (bounds.where(F.col("_first").isNotNull())
                  .select(F.explode(starts).alias("_start"))
                  .select(F.last_day("_start").alias("month_end")))


def monthly_trends(lines: DataFrame) -> DataFrame:
    """Purchase revenue and distinct orders per month, empty months 0."""
    per = (purchases(lines).groupBy(month_end().alias("month_end"))
           .agg(F.sum("revenue").alias("revenue"), F.count_distinct("invoice").alias("orders")))
    return (month_spine(lines).join(per, "month_end", "left")
            .select("month_end",
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast(T.LongType()).alias("orders")))


def revenue_by_month_of_year(lines: DataFrame) -> DataFrame:
    """Purchase revenue per month number, pooled over years; months without purchases absent."""
    return (purchases(lines).groupBy(F.month("invoice_ts").cast(T.IntegerType()).alias("month"))
            .agg(F.sum("revenue").cast(MONEY).alias("revenue")))


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Purchase revenue per weekday (Monday = 0), always seven rows, null when none."""
    per = (purchases(lines).groupBy(F.weekday("invoice_ts").cast(T.IntegerType()).alias("dow"))
           .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    spine = lines.sparkSession.range(0, 7).select(
        F.col("id").cast(T.IntegerType()).alias("dow"),
        F.element_at(names, F.col("id").cast(T.IntegerType()) + 1).alias("day_name"))
    return spine.join(per, "dow", "left").select("dow", "day_name", "revenue")


def top_products(lines: DataFrame, measure: str = "revenue", n: int = 20, out: str | None = None) -> DataFrame:
    """The n descriptions with the highest purchase ``measure`` (revenue or quantity).

    Ties go to the description first in binary order.  Null descriptions are
    left out.  The cut runs as a distributed top-k.
    """
    out = out or measure
    total_type = MONEY if measure == "revenue" else T.LongType()
    per = (purchases(lines).where(F.col("description").isNotNull())
           .groupBy("description").agg(F.sum(measure).cast(total_type).alias(out)))
    best = per.orderBy(F.col(out).desc(), F.col("description").asc()).limit(n)
    order = Window.orderBy(F.col(out).desc(), F.col("description").asc())
    return best.select(F.row_number().over(order).cast(T.IntegerType()).alias("rank"), "description", out)


def returns_summary(lines: DataFrame) -> DataFrame:
    """Purchase and return lines and value; return rates by lines and by value."""
    ret = is_return()
    agg = lines.agg(
        F.count_if(~ret).cast(T.LongType()).alias("purchase_lines"),
        F.count_if(ret).cast(T.LongType()).alias("return_lines"),
        F.coalesce(F.sum(F.when(~ret, F.col("revenue"))), F.lit(0)).cast(MONEY).alias("purchase_value"),
        (-F.coalesce(F.sum(F.when(ret, F.col("revenue"))), F.lit(0))).cast(MONEY).alias("return_value"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        "purchase_lines", "return_lines", "purchase_value", "return_value",
        pct(F.col("return_lines"), F.col("_all")).alias("return_line_pct"),
        F.when(F.col("purchase_value") != 0, pct(F.col("return_value"), F.col("purchase_value"))).alias("return_value_pct"),
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Each return line with the customer's latest purchase of the same product up to then.

    Purchases and returns of a customer and stock code are read once in time
    order (at equal times purchases first, by invoice), and each return takes
    the last purchase seen.  Returns without one keep nulls.
    """
    bought = F.when(is_purchase() & F.col("stock_code").isNotNull(), F.struct("invoice", "invoice_ts"))
    so_far = (Window.partitionBy("customer_id", "stock_code").orderBy("invoice_ts", is_return(), "invoice")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = lines.withColumn("_match", F.last(bought, ignorenulls=True).over(so_far)).where(is_return())
    away = F.col("invoice_ts") - F.col("_match.invoice_ts")
    return matched.select(
        "invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id",
        F.col("_match.invoice").alias("purchase_invoice"), F.col("_match.invoice_ts").alias("purchase_ts"),
        F.extract(F.lit("DAY"), away).cast(T.IntegerType()).alias("days_to_return"))


def product_return_rates(lines: DataFrame, min_units: int = 100) -> DataFrame:
    """Units and value returned of each product as a share of what was sold, from ``min_units`` sold units on."""
    def total(value: str, which: Column, kind: T.DataType) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(value))), F.lit(0)).cast(kind)

    per = lines.where(F.col("description").isNotNull()).groupBy("description").agg(
        total("quantity", is_purchase(), T.LongType()).alias("units_sold"),
        (-total("quantity", is_return(), T.LongType())).alias("units_returned"),
        total("revenue", is_purchase(), MONEY).alias("value_sold"),
        (-total("revenue", is_return(), MONEY)).cast(MONEY).alias("value_returned"))
    return per.where(F.col("units_sold") >= min_units).select(
        "description", "units_sold", "units_returned",
        pct(F.col("units_returned"), F.col("units_sold")).alias("unit_return_pct"),
        "value_sold", "value_returned",
        pct(F.col("value_returned"), F.col("value_sold")).alias("value_return_pct"))


def monthly_return_rate(lines: DataFrame) -> DataFrame:
    """Returned value as % of purchase revenue per month of the purchase range.

    Null outside the months between the first and last return, and when the
    month has no purchase revenue; 0 for a month without returns inside it.
    """
    ret = is_return()
    per = lines.groupBy(month_end().alias("month_end")).agg(
        F.sum(F.when(~ret, F.col("revenue"))).alias("_pur"),
        F.sum(F.when(ret, F.col("revenue"))).alias("_ret"),
    )
    span = lines.where(ret).agg(F.min(month_end()).alias("_rfirst"), F.max(month_end()).alias("_rlast"))
    joined = month_spine(lines).join(per, "month_end", "left").crossJoin(F.broadcast(span))
    inside = (F.col("month_end") >= F.col("_rfirst")) & (F.col("month_end") <= F.col("_rlast"))
    pur = F.coalesce(F.col("_pur"), F.lit(0))
    returned = -F.coalesce(F.col("_ret"), F.lit(0))
    return joined.select(
        "month_end",
        F.when(inside & (pur != 0), pct(returned, pur)).alias("rate_pct"),
    )


def customer_purchase_stats(lines: DataFrame) -> DataFrame:
    """Distinct purchase invoices and gross purchase revenue per customer."""
    return (purchases(lines).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count_distinct("invoice").cast(T.LongType()).alias("invoices"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def invoice_sizes(lines: DataFrame) -> DataFrame:
    """Distinct stock codes and total units per purchase invoice."""
    return (purchases(lines).groupBy("invoice")
            .agg(F.count_distinct("stock_code").cast(T.LongType()).alias("lines"),
                 F.sum("quantity").cast(T.LongType()).alias("items")))


def revenue_concentration(stats: DataFrame, top_fraction: float = 0.2) -> DataFrame:
    """Cumulative revenue share over customers, best first, and the top fifth's share.

    The ranking and running sum are distributed (range partitions plus
    offsets).  ``top_share`` is the cumulative share at rank
    floor(top_fraction n) + 1.
    """
    ranked = rank_rows(stats.select("customer_id", "revenue"),
                       [F.col("revenue").desc(), F.col("customer_id").asc()],
                       rank_col="rank", count_col="_n", running_sum=("revenue", "_cum"))
    total = stats.agg(F.sum("revenue").cast(T.DoubleType()).alias("_total"))
    shared = ranked.crossJoin(F.broadcast(total)).withColumn(
        "cum_share", F.try_divide(F.col("_cum").cast(T.DoubleType()), F.col("_total")))
    cut = (shared.where(F.col("rank") == F.floor(F.col("_n") * top_fraction) + 1)
                 .select(F.col("cum_share").alias("top_share")))
    return shared.crossJoin(F.broadcast(cut)).select(
        F.col("rank").cast(T.LongType()).alias("rank"), "customer_id", "revenue", "cum_share", "top_share")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again in each later month.

    Customers are grouped by the month of their first purchase.  For every
    cohort and every month offset from 0 to the last purchase month, the
    number of cohort customers with a purchase in that month, zero-filled.
    Customer-months are de-duplicated first, so a customer with many lines
    adds one row per active month.
    """
    active = (purchases(lines).where(F.col("customer_id").isNotNull())
              .select("customer_id", month_end().alias("month_end")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month_end").alias("cohort_month"))
    offsets = (active.join(first, "customer_id")
               .select("cohort_month",
                       F.months_between("month_end", "cohort_month").cast(T.IntegerType()).alias("month_offset")))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("_active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).cast(T.LongType()).alias("cohort_size"))
    last = active.agg(F.max("month_end").alias("_last"))
    # One row per cohort month, each expanded to its months up to the last one.
    spine = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast(T.IntegerType())))
         .alias("month_offset"))
    joined = spine.join(counts, ["cohort_month", "month_offset"], "left")
    customers = F.coalesce(F.col("_active"), F.lit(0)).cast(T.LongType())
    return joined.select("cohort_month", F.col("month_offset").cast(T.IntegerType()).alias("month_offset"),
                         "cohort_size", customers.alias("customers"),
                         pct(customers, F.col("cohort_size")).alias("retention_pct"))
