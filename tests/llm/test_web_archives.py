"""Archives written and read back: payloads full of records, small splits, repeated pages."""

import base64
import hashlib
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.llm.web_archives import page_key, read_archives, write_archives


@pytest.fixture()
def folder(tmp_path):
    return f"{tmp_path}/{uuid.uuid4().hex}"


@pytest.fixture()
def small_splits(spark):
    """Files are read in parts of a few thousand bytes, by many tasks."""
    settings = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def embedded(text):
    """A made-up record as it would stand in an archive."""
    return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n"


def made_pages():
    """Made-up pages whose texts hold records, headers and line breaks in awkward places."""
    rng = random.Random(11)
    parts = [embedded("inner"), embedded("x" * 40), "\r\n\r\n", "\nWARC/1.", "\nWARC/1.1\r\nContent-Length: 7\r\n\r\n", "plain é ", "\n", "<p>", "WARC/1.0\r\n"]
    texts = [None, "", "WARC/1.1\r\n", "\r\n\r\nWARC/1.1\r\n", "same", "same", "same", "é" * 400]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(120)]
    urls = ["http://a/", None, "http://b/\r\nWARC/1.1", "http://c/WARC/1.1"]
    return [(i, urls[i % 4], t, "extra") for i, t in enumerate(texts)]


def test_payloads_come_back_whole(spark, folder, small_splits):
    rows = made_pages()
    write_archives(spark.createDataFrame(rows, "page_id int, url string, html string, path string").repartition(3), folder)
    got = {int(r.page): r for r in read_archives(spark, folder).withColumn("page", page_key("record_id")).withColumn("first", page_key("refers_to")).collect()}
    first = {}
    for page, _, text, _ in rows:
        first.setdefault(text or "", page)
    assert sorted(got) == [r[0] for r in rows]
    for page, url, text, _ in rows:
        data, row = (text or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = first[text or ""]
        assert (row.record_type, row.first) == (("response", None) if original == page else ("revisit", str(original)))
        assert row.payload == (data if original == page else None)
        assert row.url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_small_payloads_are_not_revisited_and_rows_may_repeat(spark, folder):
    rows = [(3, "u", "same"), (2, "u", "same"), (2, "u", "same"), (5, "u", "much longer"), (4, "u", "much longer"), (None, None, "much longer")]
    write_archives(spark.createDataFrame(rows, "page_id int, url string, html string"), folder, least_bytes=5)
    got = read_archives(spark, folder, payloads=False).select(page_key("record_id").alias("page"), "record_type", page_key("refers_to").alias("first"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("3", "response", None), ("2", "response", None), ("2", "response", None), ("5", "revisit", "4"), ("4", "response", None), (None, "revisit", "4")], key=str)


def test_empty_table_gives_no_records(spark, folder):
    write_archives(spark.createDataFrame([], "page_id int, url string, html string"), folder)
    assert read_archives(spark, folder).where(F.col("record_id").isNotNull()).count() == 0
