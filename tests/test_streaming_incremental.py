"""Streams and incremental merges end where a single batch run ends, across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tillroll.constants import LINE_COLUMNS
from tillroll.operators import rfm, sales
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import incremental
from tillroll.sources import layers
from tillroll.sources.tables import conform_lines, exclusion_patterns, read_code_exclusions, read_invoice_lines
from tillroll.streaming import lines as streams


def _split_source(folder: str, parts: int) -> str:
    """Copy invoice_lines into several files (in sheet order) so a stream sees several batches."""
    table = pq.read_table(f"{folder}/invoice_lines.parquet")
    target = tempfile.mkdtemp(prefix="stream-source-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{target}/part-{i:03d}.parquet")
    return target


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _batch_clean(spark, folder):
    patterns = exclusion_patterns(read_code_exclusions(spark, f"{folder}/code_exclusions.parquet"))
    raw = conform_lines(read_invoice_lines(spark, f"{folder}/invoice_lines.parquet"))
    return clean_transactions(raw, patterns), patterns


def test_streams_survive_restart_and_equal_batch(spark, odd):
    expected, patterns = _batch_clean(spark, odd)
    source = _split_source(odd, 4)
    work = tempfile.mkdtemp(prefix="stream-work-")
    silver, ckpt = f"{work}/silver", f"{work}/ckpt/silver"
    # First run stops after two files; the restart picks up the rest.
    first = streams.clean_line_stream(spark, source, silver, ckpt, patterns, max_files_per_trigger=1,
                                      available_now=False)
    while first.lastProgress is None or first.lastProgress["batchId"] < 1:
        first.awaitTermination(1)
    first.stop()
    partial = spark.read.schema(streams.SILVER_SCHEMA).parquet(silver).count()
    assert 0 < partial < expected.count()
    streams.clean_line_stream(spark, source, silver, ckpt, patterns, max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(streams.SILVER_SCHEMA).parquet(silver)
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))
    # Running again with nothing new changes nothing.
    streams.clean_line_stream(spark, source, silver, ckpt, patterns).awaitTermination()
    assert spark.read.schema(streams.SILVER_SCHEMA).parquet(silver).count() == expected.count()

    streams.monthly_revenue_stream(spark, silver, work, f"{work}/ckpt/monthly").awaitTermination()
    monthly = streams.read_state(spark, work, "monthly_revenue", streams.MONTHLY_SCHEMA).select("month_end", "revenue", "orders")
    batch_monthly = sales.monthly_trends(expected).where(F.col("orders") > 0)
    assert_same_rows(rows_of(monthly.toPandas()), rows_of(batch_monthly.toPandas()))

    streams.customer_rfm_stream(spark, silver, work, f"{work}/ckpt/rfm").awaitTermination()
    state = streams.read_state(spark, work, "customer_rfm_state", streams.CUSTOMER_SCHEMA).where(F.col("frequency") > 0)
    batch = rfm.customer_activity(expected).where(F.col("frequency") > 0).select(
        "customer_id", "last_purchase_ts", "frequency", "monetary")
    assert_same_rows(rows_of(state.select("customer_id", "last_purchase_ts", "frequency", "monetary").toPandas()),
                     rows_of(batch.toPandas()))


def test_merges_are_idempotent_and_equal_full_cleaning(spark, odd):
    expected, patterns = _batch_clean(spark, odd)
    root = tempfile.mkdtemp(prefix="merge-")
    raw = read_invoice_lines(spark, f"{odd}/invoice_lines.parquet")
    first = raw.where(F.col("sheet") == "Year 2021-2022")
    second = raw.where(F.col("sheet") == "Year 2022-2023")
    incremental.merge_into_silver(spark, first, patterns, root)
    after_first = incremental.read_silver(spark, root).count()
    assert incremental.merge_into_silver(spark, first, patterns, root).count() == 0
    assert incremental.read_silver(spark, root).count() == after_first
    incremental.merge_into_silver(spark, second, patterns, root)
    assert incremental.merge_into_silver(spark, second, patterns, root).count() == 0
    got = incremental.read_silver(spark, root)
    assert_same_rows(rows_of(got.select(*LINE_COLUMNS, "revenue").toPandas()), rows_of(expected.toPandas()))


def test_rfm_upsert_touches_only_new_customers(spark, odd):
    expected, patterns = _batch_clean(spark, odd)
    root = tempfile.mkdtemp(prefix="upsert-")
    raw = read_invoice_lines(spark, f"{odd}/invoice_lines.parquet")
    incremental.merge_into_silver(spark, raw.where(F.col("sheet") == "Year 2021-2022"), patterns, root)
    silver1 = incremental.read_silver(spark, root)
    before = rfm.compute_rfm(silver1).toPandas()
    added = incremental.merge_into_silver(spark, raw.where(F.col("sheet") == "Year 2022-2023"), patterns, root)
    touched = {r.customer_id for r in added.select("customer_id").distinct().collect()}
    silver = incremental.read_silver(spark, root)
    upserted = incremental.upsert_rfm(spark, spark.createDataFrame(before, rfm.compute_rfm(silver1).schema),
                                      silver, added).toPandas()
    assert_same_rows(rows_of(upserted), rows_of(rfm.compute_rfm(expected).toPandas()))
    untouched = before[~before.customer_id.isin(touched)]
    merged = untouched.merge(upserted, on="customer_id", suffixes=("", "_new"))
    assert len(merged) == len(untouched)
    assert (merged.recency == merged.recency_new).all() and (merged.monetary == merged.monetary_new).all()


def test_layer_versions_replace_and_optional_reads(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    assert layers.read_table(spark, root, "missing", optional=True) is None
    layers.write_table(spark.range(3), root, "t")
    layers.write_table(spark.range(5), root, "t")
    assert layers.read_table(spark, root, "t").count() == 5
    # A version without a completion marker is never read.
    os.makedirs(f"{root}/t/v99999999999999999999-partial")
    assert layers.read_table(spark, root, "t").count() == 5


def test_csv_report_round_trip_with_commas_and_quotes(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    # Made-up product names holding the delimiter and quote characters.
    df = spark.createDataFrame([(1, 'SET OF 3, "RED" CUPS'), (2, "PLAIN")], "rank int, description string")
    path = layers.write_report(df, root, "top")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"SET OF 3, ""RED"" CUPS"' in text
    back = layers.read_report(spark, root, "top").orderBy("rank").collect()
    assert back[0].description == 'SET OF 3, "RED" CUPS'


def test_change_log_keeps_latest_value_per_key_and_compacts(spark):
    root = tempfile.mkdtemp(prefix="changes-")
    schema = "k long, v long"
    for batch in range(7):
        rows = [(k, batch * 10 + k) for k in range(batch % 3, 6, 2)]
        layers.append_changes(spark.createDataFrame(rows, schema), root, "t", batch, ["k"], compact_every=3)
    # A replayed batch writes the same values again.
    layers.append_changes(spark.createDataFrame([(0, 60), (2, 62), (4, 64)], schema), root, "t", 6, ["k"],
                          compact_every=3)
    got = {r.k: r.v for r in layers.read_latest(spark, root, "t", ["k"]).collect()}
    assert got == {0: 60, 1: 41, 2: 62, 3: 43, 4: 64, 5: 45}
    assert os.path.isdir(f"{root}/t/snapshots")
