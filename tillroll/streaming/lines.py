"""Streaming silver lines, monthly revenue and customer RFM state.

``clean_line_stream`` reads raw line files as they arrive, cleans them row by
row and de-duplicates against every line seen before (streaming state, no
watermark, so late lines are never dropped), appending new distinct lines to
a Parquet silver folder through the exactly-once file sink.

The gold streams read that silver folder as a stream.  Each keeps its
aggregate in the checkpointed state store and emits only the keys a batch
changed (update mode); a foreachBatch sink appends them to a change-log table
(see ``layers.append_changes``), so a batch costs what it changes.  The
values are absolute, so replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.constants import HOME_COUNTRY, LINE_COLUMNS
from tillroll.functions.columns import is_purchase, month_end
from tillroll.operators.cleaning import filter_lines, with_revenue
from tillroll.sources import layers
from tillroll.sources.tables import RAW_LINE_SCHEMA, conform_lines

SILVER_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 3)),
])


def clean_line_stream(spark: SparkSession, source_dir: str, silver_dir: str, checkpoint_dir: str,
                      patterns: Sequence[str], file_glob: str = "*.parquet", country: str = HOME_COUNTRY,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the raw-to-silver stream; returns the running query."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    kept = filter_lines(conform_lines(raw), patterns, country)
    distinct = with_revenue(kept.dropDuplicates(list(LINE_COLUMNS)))
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(silver_dir)


def _silver_stream(spark: SparkSession, silver_dir: str) -> DataFrame:
    return spark.readStream.schema(SILVER_SCHEMA).parquet(silver_dir)


def _change_sink(root: str, name: str, keys: Sequence[str]):
    """foreachBatch function appending the changed keys of a batch to a change-log table."""
    def sink(changed: DataFrame, batch_id: int) -> None:
        layers.append_changes(changed, root, name, batch_id, list(keys))
    return sink


MONTHLY_SCHEMA = "month_end date, revenue decimal(38,3), orders bigint"
CUSTOMER_SCHEMA = "customer_id bigint, last_purchase_ts timestamp_ntz, frequency bigint, monetary decimal(38,3)"


def read_state(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Current rows of a streamed aggregate: the latest value written for each key, the first column.

    There are no rows before the stream has had a line to count.
    """
    key = schema.split()[0]
    state = layers.read_latest(spark, root, table, [key])
    return spark.createDataFrame([], schema) if state is None else state


def monthly_revenue_stream(spark: SparkSession, silver_dir: str, root: str, checkpoint_dir: str,
                           table: str = "monthly_revenue", available_now: bool = True) -> StreamingQuery:
    """Keep purchase revenue and distinct orders per month up to date from the silver stream.

    Revenue adds every new silver line (silver lines are already distinct);
    orders add one for each (month, invoice) seen for the first time.
    """
    pur = _silver_stream(spark, silver_dir).where(is_purchase()).withColumn("month_end", month_end())
    revenue = pur.select("month_end", F.col("revenue").cast(T.DecimalType(38, 3)).alias("revenue"),
                         F.lit(0).cast(T.LongType()).alias("orders"))
    firsts = (pur.select("month_end", "invoice").dropDuplicates(["month_end", "invoice"])
              .select("month_end", F.lit(0).cast(T.DecimalType(38, 3)).alias("revenue"),
                      F.lit(1).cast(T.LongType()).alias("orders")))
    per_month = (revenue.unionByName(firsts).groupBy("month_end")
                 .agg(F.sum("revenue").cast(T.DecimalType(38, 3)).alias("revenue"),
                      F.sum("orders").cast(T.LongType()).alias("orders")))
    writer = (per_month.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_change_sink(root, table, ["month_end"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def customer_rfm_stream(spark: SparkSession, silver_dir: str, root: str, checkpoint_dir: str,
                        table: str = "customer_rfm_state", available_now: bool = True) -> StreamingQuery:
    """Keep each customer's last purchase, purchase invoices and net revenue up to date.

    Rows for customers with only returns are kept in the table with
    frequency 0, so a later purchase updates them; readers filter them out.
    """
    silver = _silver_stream(spark, silver_dir).where(F.col("customer_id").isNotNull())
    purchase = is_purchase()
    lines = silver.select("customer_id",
                          F.when(purchase, F.col("invoice_ts")).alias("last_purchase_ts"),
                          F.col("revenue").cast(T.DecimalType(38, 3)).alias("monetary"),
                          F.lit(0).cast(T.LongType()).alias("frequency"))
    firsts = (silver.where(purchase).select("customer_id", "invoice").dropDuplicates(["customer_id", "invoice"])
              .select("customer_id", F.lit(None).cast(T.TimestampNTZType()).alias("last_purchase_ts"),
                      F.lit(0).cast(T.DecimalType(38, 3)).alias("monetary"),
                      F.lit(1).cast(T.LongType()).alias("frequency")))
    per_customer = (lines.unionByName(firsts).groupBy("customer_id")
                    .agg(F.max("last_purchase_ts").alias("last_purchase_ts"),
                         F.sum("frequency").cast(T.LongType()).alias("frequency"),
                         F.sum("monetary").cast(T.DecimalType(38, 3)).alias("monetary")))
    writer = (per_customer.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_change_sink(root, table, ["customer_id"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
