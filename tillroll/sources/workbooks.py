"""Decode exported workbook cells into typed raw invoice lines.

The input is the stored cells of ``.xlsx`` workbooks (one row per non-empty
cell) and each workbook's shared-string table.  Decoding is a distributed
join and pivot: string cells look up their text by (workbook, index), then
the cells of each (workbook, sheet, row) become one line.  Number cells hold
their value as text; date cells count days since 1899-12-30 with the time of
day as a fraction.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import table_path

# Header order of the exported sheets.
HEADER = ("invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id", "country")

_EPOCH = _dt.date(1899, 12, 30)


def cell_texts(cells: DataFrame, strings: DataFrame) -> DataFrame:
    """Every cell with its text resolved: shared strings looked up, others as stored.

    Only string cells take part in the join; number and inline cells bypass
    it, so they never pile up on a null join key.
    """
    keys = ["workbook", "sheet", "row_num", "col_num", "cell_type"]
    shared = (cells.where(F.col("cell_type") == "s")
              .withColumn("string_idx", F.col("value").try_cast(T.LongType()))
              .join(strings.select("workbook", "string_idx", "text"), ["workbook", "string_idx"], "left")
              .select(*keys, "text"))
    other = cells.where(F.col("cell_type") != "s").select(*keys, F.col("value").alias("text"))
    return shared.unionByName(other)


def _whole_number_text(text: Column) -> Column:
    as_number = F.round(text.try_cast(T.DoubleType())).cast(T.DecimalType(38, 0)).cast(T.StringType())
    return F.when(text.rlike(r"^-?[0-9]+$"), text).otherwise(as_number)


def _serial_to_timestamp(text: Column) -> Column:
    seconds = F.round(text.try_cast(T.DoubleType()) * 86400).cast(T.LongType())
    days = F.floor(seconds / 86400).cast(T.IntegerType())
    rest = seconds - days.cast(T.LongType()) * 86400
    midnight = F.date_add(F.lit(_EPOCH), days).cast(T.TimestampNTZType())
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest.cast(T.DecimalType(18, 6)))


def decode_workbooks(cells: DataFrame, strings: DataFrame) -> DataFrame:
    """Typed raw lines, one per data row (row 2 on) of every sheet, repeats kept, text untouched."""
    texts = cell_texts(cells, strings).where(F.col("row_num") >= 2)
    pivot = texts.groupBy("workbook", "sheet", "row_num").agg(*[
        F.max(F.when(F.col("col_num") == i, F.struct("cell_type", "text"))).alias(name)
        for i, name in enumerate(HEADER, start=1)
    ])

    def text(name: str) -> Column:
        return F.col(f"{name}.text")

    def is_number(name: str) -> Column:
        return F.col(f"{name}.cell_type") == "n"

    return pivot.select(
        F.col("workbook").cast(T.StringType()).alias("workbook"),
        F.col("sheet").cast(T.StringType()).alias("sheet"),
        F.col("row_num").cast(T.LongType()).alias("row_num"),
        F.when(is_number("invoice"), _whole_number_text(text("invoice"))).otherwise(text("invoice")).alias("invoice"),
        F.when(is_number("stock_code"), _whole_number_text(text("stock_code"))).otherwise(text("stock_code")).alias("stock_code"),
        text("description").alias("description"),
        F.round(text("quantity").try_cast(T.DoubleType())).cast(T.LongType()).alias("quantity"),
        F.when(is_number("invoice_ts"), _serial_to_timestamp(text("invoice_ts")))
         .otherwise(text("invoice_ts").try_cast(T.TimestampNTZType())).alias("invoice_ts"),
        text("price").try_cast(T.DoubleType()).cast(T.DecimalType(18, 3)).alias("price"),
        F.round(text("customer_id").try_cast(T.DoubleType())).cast(T.LongType()).alias("customer_id"),
        text("country").alias("country"),
    )


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the ``workbook_cells`` and ``workbook_strings`` tables of a data folder."""
    cells = spark.read.parquet(table_path(folder, "workbook_cells"))
    strings = spark.read.parquet(table_path(folder, "workbook_strings"))
    return decode_workbooks(cells, strings)
