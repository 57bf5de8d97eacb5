"""Columns that a table brings along pass through unchanged, whatever their names."""

from pyspark.sql import functions as F

from recsift.llm import source_mixing, toxicity

EXTRA = ["_size", "_copies", "_key", "_found", "found", "row"]


def test_extra_columns_stay(spark):
    rows = [(i, None if i == 3 else f"some plain words number {i}", "web" if i % 2 else None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.concat(F.lit(c), "doc_id") for c in EXTRA})
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(30)], "doc_id long, toxic int")
    for kept in (source_mixing.mix(docs), toxicity.drop_toxic(docs, labels)):
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r[c] == f"{c}{r.doc_id}" for r in found for c in EXTRA)
