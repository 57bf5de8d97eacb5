"""Building a TF-IDF index (vocabulary + postings) from a records table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.index_store import SavedIndex
from .interim import materialize
from .term_vectors import counted_vectors, counts_by_record, record_words, term_totals, unit_vectors
from .tfidf import DEFAULT_MAX_TERMS, choose_terms, weigh


@dataclass
class TextIndex:
    records: DataFrame
    vocabulary: DataFrame  # term, term_id, cf, df, idf
    postings: DataFrame  # key, term, weight
    key: str
    n_fit: int
    max_terms: int | None
    vectors: DataFrame | None = None  # the postings in one short row per record

    def meta(self, name: str) -> DataFrame:
        spark = self.records.sparkSession
        return spark.createDataFrame(
            [(name, self.key, int(self.n_fit), self.max_terms)],
            "index_name string, key string, fit_rows long, max_terms long",
        )

    def to_saved(self, name: str) -> SavedIndex:
        return SavedIndex(
            records=self.records, vocabulary=self.vocabulary, postings=self.postings,
            meta=self.meta(name), key=self.key, vectors=self.vectors,
        )


def build_index(
    records: DataFrame,
    key: str,
    text_col: str,
    max_terms: int | None = DEFAULT_MAX_TERMS,
    fit_keys: DataFrame | None = None,
    fit_records: DataFrame | None = None,
    fit_text_col: str | None = None,
    unique_keys: bool = False,
) -> TextIndex:
    """Fit a vocabulary and weigh every record.

    The fit corpus is all records by default, the records whose key is in
    ``fit_keys``, or a separate ``fit_records`` table (its own text column),
    e.g. cleaned training text for an index served over raw text.
    ``unique_keys`` says that no key of the records repeats.
    """
    words = record_words(records, key, text_col, unique_keys)
    if fit_records is not None:
        fit_words = record_words(fit_records, key, fit_text_col or text_col, unique_keys)
        n_fit = fit_records.count()
    elif fit_keys is not None:
        fit_words = words.join(fit_keys.select(key), key, "left_semi")
        n_fit = fit_keys.select(key).count()
    else:
        fit_words = words
        n_fit = records.count()
    vocab = materialize(choose_terms(term_totals(fit_words), n_fit, max_terms).terms)
    vectors = None
    if max_terms is None:
        postings = weigh(counts_by_record(words, key), vocab, key, broadcast_vocab=False)
    else:
        postings, vectors = unit_vectors(words, vocab, key), counted_vectors(words, vocab, key)
    return TextIndex(records=records, vocabulary=vocab, postings=postings, key=key, n_fit=n_fit, max_terms=max_terms, vectors=vectors)


def index_shape(index_records: DataFrame, vocabulary: DataFrame, postings: DataFrame) -> DataFrame:
    """One row: indexed records, vocabulary size, non-zero cells, and their
    percentage of the full matrix (null when the matrix is empty)."""

    def tally(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("m"), "v")

    parts = tally(index_records, "n_rows").unionByName(tally(vocabulary, "n_terms")).unionByName(tally(postings, "nnz"))
    one = parts.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).cast("long").alias(n) for n in ("n_rows", "n_terms", "nnz")])
    cells = F.col("n_rows") * F.col("n_terms")
    return one.select(
        "n_rows", "n_terms", "nnz",
        F.when(cells > 0, F.lit(100.0) * F.col("nnz") / cells).alias("density_pct"),
    )


def top_terms(postings: DataFrame, n: int) -> DataFrame:
    """``(rank, term, total_weight)``: the ``n`` terms with the largest summed weight.

    Terms whose sums agree to 6 decimal places count as tied (summation
    order moves the last bits) and are ordered by term.
    """
    totals = postings.groupBy("term").agg(F.sum("weight").alias("total_weight"))
    order = [F.desc(F.round("total_weight", 6)), F.asc("term")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "total_weight")
