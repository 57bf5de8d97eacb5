import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recsift.sources.csv import read_csv, write_csv
from recsift.sources.fallback import first_usable
from recsift.sources.index_store import SavedIndex, latest_version, load_index, save_index

SCHEMA = T.StructType(
    [
        T.StructField("k", T.LongType()), T.StructField("t", T.StringType()), T.StructField("x", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    import datetime as dt

    # Made-up awkward text for the test: quotes, commas, tabs, line breaks, padding.
    rows = [
        (1, 'say "hi", then\tleave\nnext line', 0.1 + 0.2, dt.datetime(2024, 1, 2, 3, 4, 5, 6)),
        (2, "", 1e7, None),
        (3, None, None, dt.datetime(2020, 2, 29)),
        (4, "  padded  ", -1.5e-300, None),
        (5, "carriage\r\nreturn", 123456789.123, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", SCHEMA)
    got = {r.k: tuple(r) for r in back.collect()}
    for r in rows:
        assert got[r[0]] == r


def test_index_store_versions(spark, scratch):
    def idx(n):
        def mk(cols, rows):
            return spark.createDataFrame(rows, cols)

        return SavedIndex(
            records=mk("k long", [(i,) for i in range(n)]),
            vocabulary=mk("term string, term_id long, cf long, df long, idf double", [("a", 0, 1, 1, 1.0)]),
            postings=mk("k long, term string, weight double", [(i, "a", 1.0) for i in range(n)]),
            meta=mk("n long", [(n,)]),
            key="k",
        )

    root = f"{scratch}/index"
    with pytest.raises(FileNotFoundError):
        load_index(spark, root, "k")
    save_index(idx(3), root)
    save_index(idx(5), root)
    loaded = load_index(spark, root, "k")
    assert loaded.records.count() == 5 and loaded.meta.first().n == 5
    assert latest_version(spark, root) == loaded.location


def test_first_usable_source(spark, scratch):
    good = spark.createDataFrame([(1,)], "a long")
    empty = spark.createDataFrame([], "a long")

    def missing():
        return spark.read.parquet(f"{scratch}/does-not-exist")

    out = first_usable([("missing", missing), ("empty", lambda: empty), ("good", lambda: good)])
    assert [tuple(r) for r in out.collect()] == [("good", 1)]
    with pytest.raises(FileNotFoundError):
        first_usable([("missing", missing)])
