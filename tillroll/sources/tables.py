"""Raw invoice-line input with a fixed schema, and the stock-code exclusion list.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Raw lines are read with a fixed schema instead of an inferred one, then
conformed to the types every later step relies on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import DEFAULT_EXCLUDED_CODES

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("sheet", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

CODE_EXCLUSION_SCHEMA = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# A configuration list, not data: more patterns than this means the wrong table.
MAX_EXCLUSION_PATTERNS = 10_000


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines as exported, with the fixed raw schema (sheet included)."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(path)


def conform_price(price: Column) -> Column:
    """Unit price as an exact decimal rounded half-up to three places."""
    return price.cast(T.DecimalType(18, 3))


def conform_customer(customer_id: Column) -> Column:
    """Customer number as a whole number; NaN counts as missing."""
    return F.when(F.isnan(customer_id), F.lit(None)).otherwise(F.round(customer_id)).cast(T.LongType())


def conform_lines(raw: DataFrame) -> DataFrame:
    """The eight line columns in their analysis types; ``sheet`` is dropped."""
    return raw.select(
        F.col("invoice").cast(T.StringType()).alias("invoice"),
        F.col("stock_code").cast(T.StringType()).alias("stock_code"),
        F.col("description").cast(T.StringType()).alias("description"),
        F.col("quantity").cast(T.LongType()).alias("quantity"),
        F.col("invoice_ts").cast(T.TimestampNTZType()).alias("invoice_ts"),
        conform_price(F.col("price")).alias("price"),
        conform_customer(F.col("customer_id")).alias("customer_id"),
        F.col("country").cast(T.StringType()).alias("country"),
    )


def union_sheets(*sheets: DataFrame) -> DataFrame:
    """Stack same-schema sheets, keeping every line (UNION ALL by column name)."""
    out = sheets[0]
    for sheet in sheets[1:]:
        out = out.unionByName(sheet)
    return out


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed raw lines (bronze content) of the ``invoice_lines`` table in ``folder``."""
    return conform_lines(read_invoice_lines(spark, table_path(folder, "invoice_lines")))


def read_code_exclusions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CODE_EXCLUSION_SCHEMA).parquet(path)


def exclusion_patterns(exclusions: DataFrame) -> list[str]:
    """The exclusion patterns as a list, after checking the list is configuration-sized."""
    rows = (exclusions.select("pattern").where(F.col("pattern").isNotNull()).distinct()
            .limit(MAX_EXCLUSION_PATTERNS + 1).collect())
    if len(rows) > MAX_EXCLUSION_PATTERNS:
        raise ValueError(f"more than {MAX_EXCLUSION_PATTERNS} exclusion patterns")
    return sorted(r.pattern for r in rows)


def load_exclusions(spark: SparkSession, folder: str) -> list[str]:
    """Exclusion patterns of the ``code_exclusions`` table in ``folder``.

    A folder without that table uses the standard list of service codes.
    """
    path = table_path(folder, "code_exclusions")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return sorted(DEFAULT_EXCLUDED_CODES)
    return exclusion_patterns(read_code_exclusions(spark, path))
