"""Joins to groups of very different sizes, on rows made up for this test."""

from pyspark.sql import functions as F

from recsift.llm.common import with_groups, written


def test_large_and_small_groups_keep_every_row(spark):
    key = F.when(F.col("id") < 4000, F.lit(0)).otherwise(F.floor(F.col("id") / 2))
    rows = spark.range(9001).select("id", key.alias("key"))
    groups = written(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).filter("n > 1"))
    found = {r.id: r.least for r in with_groups(rows, groups, ["key"], "left").collect()}
    assert found == {i: 0 if i < 4000 else None if i == 9000 else i - i % 2 for i in range(9001)}
    assert with_groups(rows, groups, ["key"]).count() == 9000
    assert with_groups(rows, groups.filter("n < 0"), ["key"]).count() == 0
