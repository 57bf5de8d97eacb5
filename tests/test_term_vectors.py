"""Terms counted within each record's row: the same as by grouping, whatever the batches."""

from pyspark.sql import functions as F

from recsift.operators import term_vectors
from recsift.operators.indexing import build_index
from recsift.operators.tfidf import document_frequencies, term_counts
from recsift.sources.index_store import load_index_at, save_index

# Made-up texts for the test; key 3 comes twice.
TEXTS = [(1, "Rural school, rural SCHOOL a funding"), (2, None), (3, "école d'été école"), (3, "été funding"), (4, "x y"), (5, "rural school")]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_counts_and_totals_equal_grouped_ones(spark, monkeypatch):
    texts = spark.createDataFrame(TEXTS, "id long, text string")
    grouped = term_counts(texts, "id", "text")
    for most in (1, 500_000):
        monkeypatch.setattr(term_vectors, "WORDS", most)
        words = term_vectors.record_words(texts, "id", "text")
        assert rows(term_vectors.counts_by_record(words, "id")) == rows(grouped)
        assert rows(term_vectors.term_totals(words)) == rows(document_frequencies(grouped))


def test_building_an_index_shuffles_no_row_per_record_and_term(spark):
    texts = spark.range(50).select("id", F.concat(F.lit("common words of record number "), F.col("id") + 10).alias("text"))
    index = build_index(texts, "id", "text", max_terms=100, unique_keys=True)
    assert "Exchange" not in index.postings._jdf.queryExecution().executedPlan().toString()
    assert index.postings.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("n")).where("abs(n - 1) > 1e-12").isEmpty()


def test_packed_records_are_whole_even_if_their_postings_lie_apart(spark):
    vocabulary = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "term string, term_id long")
    held = [(1, "a", 0.6), (1, "b", 0.8), (2, "c", 1.0), (1, "c", 0.5), (3, "b", 1.0)]
    packed = term_vectors.packed_records(spark.createDataFrame(held, "id long, term string, weight double").coalesce(1), vocabulary, "id")
    assert {r.id: sorted(zip(r.us, r.ws)) for r in packed.collect()} == {1: [(0, 0.6), (1, 0.8), (2, 0.5)], 2: [(2, 1.0)], 3: [(1, 1.0)]}
    assert packed.count() == 3


def test_saved_postings_take_one_short_row_per_record(spark, scratch):
    texts = spark.createDataFrame([(7, None), *TEXTS], "id long, text string")
    built = build_index(texts.where("id <> 3"), "id", "text", max_terms=4, unique_keys=True)
    saved = load_index_at(spark, save_index(built.to_saved("texts"), f"{scratch}/short"), "id")
    stored = spark.read.parquet(f"{saved.location}/postings")
    assert stored.count() == stored.select("id").distinct().count() < built.postings.count()
    assert rows(saved.postings) == rows(built.postings)
    ids = {r.term: r.term_id for r in built.vocabulary.collect()}
    part = built.vocabulary.where("term_id > 0")
    packed = term_vectors.packed_vectors(saved.vectors, part, "id").collect()
    assert sorted((r.id, u, w) for r in packed for u, w in zip(r.us, r.ws)) == sorted((k, ids[t], w) for k, t, w in rows(built.postings) if ids[t])
    assert term_vectors.packed_vectors(saved.vectors, part.limit(0), "id").isEmpty()
