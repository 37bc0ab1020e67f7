"""Data-quality profiles of raw (bronze) invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import LINE_COLUMNS
from tillroll.functions.columns import is_return


def dataset_overview(lines: DataFrame, approximate: bool = False, log2_buckets: int = 14) -> DataFrame:
    """Row count, time range and distinct invoices, stock codes, customers and countries.

    ``approximate=True`` uses HyperLogLog sketches of ``2 ** log2_buckets``
    buckets (about 1% error), which merge map-side and never shuffle the raw
    values.
    """
    def distinct(c: str):
        if approximate:
            return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_buckets)), F.lit(0)).cast(T.LongType())
        return F.count_distinct(c).cast(T.LongType())

    return lines.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        distinct("invoice").alias("invoices"),
        distinct("stock_code").alias("stock_codes"),
        distinct("customer_id").alias("customers"),
        distinct("country").alias("countries"),
    )


def null_profile(lines: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Null count and percentage (2 decimals, half to even) per column, in one scan."""
    counts = lines.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr("_rows", f"stack({len(columns)}, {stack}) AS (column_name, nulls)")
    return long.select(
        "column_name",
        F.col("nulls").cast(T.LongType()).alias("nulls"),
        F.bround(F.try_divide(F.col("nulls") * 100.0, F.col("_rows").cast(T.DoubleType())), 2).alias("null_pct"),
    )


def invalid_line_counts(lines: DataFrame) -> DataFrame:
    """Lines with quantity <= 0, price <= 0, or a return invoice."""
    return lines.agg(
        F.count_if(F.col("quantity") <= 0).cast(T.LongType()).alias("nonpositive_quantity"),
        F.count_if(F.col("price") <= 0).cast(T.LongType()).alias("nonpositive_price"),
        F.count_if(is_return()).cast(T.LongType()).alias("return_lines"),
    )


def country_distribution(lines: DataFrame, top: int = 10) -> DataFrame:
    """Top countries by net revenue (returns included), with lines and revenue share."""
    per = lines.groupBy("country").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("lines"),
        F.sum(F.col("quantity").cast(T.DecimalType(20, 0)) * F.col("price")).cast(T.DecimalType(38, 3)).alias("revenue"),
    )
    # One row per country: the share window runs over the aggregated countries only.
    everything = Window.partitionBy()
    per = per.withColumn(
        "revenue_pct",
        F.bround(F.try_divide(F.col("revenue").cast(T.DoubleType()) * 100.0,
                              F.sum(F.col("revenue")).over(everything).cast(T.DoubleType())), 2),
    )
    best = per.orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last()).limit(top)
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    return best.select(F.row_number().over(order).cast(T.IntegerType()).alias("rank"),
                       "country", "lines", "revenue", "revenue_pct")
