"""Tables stored as folders of part files, further sheets and files added later lose no line."""

import shutil

from pyspark.sql import functions as F

from tillroll.plans import incremental, reports, streams


def test_all_sheets_and_part_files_are_read(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    third = F.when(F.crc32(F.col("invoice").cast("binary")) % 4 == 0, "A further sheet").otherwise(F.col("sheet"))
    lines.withColumn("sheet", third).repartition(3).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    shutil.copy(f"{data_root}/sf0.001/code_exclusions.parquet", tmp_path)
    expected = reports.clean_transactions(spark, str(tmp_path)).count()
    assert incremental.merge_silver_batches(spark, str(tmp_path)).count() == expected
    assert streams.stream_clean_lines(spark, str(tmp_path)).count() == expected

    more = lines.limit(50).withColumn("invoice", F.concat(F.lit("9"), "invoice"))
    more.write.mode("append").parquet(f"{tmp_path}/invoice_lines.parquet")
    assert streams.stream_clean_lines(spark, str(tmp_path)).count() == reports.clean_transactions(spark, str(tmp_path)).count()


def test_streams_read_a_replaced_file_again(spark, data_root, tmp_path):
    table = tmp_path / "invoice_lines.parquet"
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet").toPandas()
    shutil.copy(f"{data_root}/sf0.001/code_exclusions.parquet", tmp_path)
    for n in (len(lines) // 2, len(lines)):
        lines.head(n).to_parquet(table, coerce_timestamps="us")
        expected = reports.clean_transactions(spark, str(tmp_path)).count()
        assert [streams.stream_clean_lines(spark, str(tmp_path)).count() for _ in range(2)] == [expected] * 2


def test_streams_without_purchases_give_no_rows(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    lines.where(F.col("invoice").startswith("C")).write.parquet(f"{tmp_path}/returns/invoice_lines.parquet")
    lines.limit(0).write.parquet(f"{tmp_path}/empty/invoice_lines.parquet")
    for folder in ("returns", "empty"):
        for stream in (streams.stream_monthly_revenue, streams.stream_customer_rfm):
            assert stream(spark, f"{tmp_path}/{folder}").count() == 0
