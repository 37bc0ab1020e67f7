"""Joins with counted keys against plain joins."""

from pyspark.sql import functions as F

from tillroll.llm.tables import join_counted


def test_common_keys_are_joined_like_others(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "all").otherwise((F.col("id") % 50).cast("string")).alias("key"), (F.col("id") % 700).alias("x"))
    rows = rows.union(spark.createDataFrame([(None, 1), ("alone", 2)], "key string, x bigint"))
    counts = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    plain = sorted(map(tuple, rows.join(counts, "key").collect()))
    for least in (1, 100, 10_000):
        joined = join_counted(rows, counts, ["key"], "n", least)
        assert joined.columns == ["key", "x", "n"]
        assert sorted(map(tuple, joined.collect())) == plain
    assert join_counted(rows.limit(0), counts.limit(0), ["key"], "n").count() == 0
