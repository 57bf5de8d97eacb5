"""Unigram + bigram TF-IDF on Spark: term counts, vocabulary, IDF, postings.

The document-term matrix is kept as a ``postings`` table ``(key, term,
weight)`` rather than ML vectors, so a search reads only the postings of its
query terms and every step stays a relational operator Catalyst can plan.

Shuffles: records are hash-partitioned by key once (or arrive that way from
de-duplication); term counting, the vocabulary join (a broadcast of at most
``max_terms`` rows) and the per-row norm then run inside those partitions.
The vocabulary needs one more shuffle, of per-partition partial counts by
term, which map-side combining keeps small even for terms found in every
row.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokens, unigrams_and_bigrams

# The id numbering below runs a small function in Python workers; ship this
# module's code with it so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MAX_TERMS = 5000


@dataclass
class FittedVocabulary:
    """Kept terms with their statistics, and the size of the fit corpus."""

    terms: DataFrame  # term, term_id, cf, df, idf
    n_fit: int
    max_terms: int | None


def term_counts(
    df: DataFrame,
    key: str,
    text_col: str,
    partitioned_by_key: bool = False,
    carry: tuple[str, ...] = (),
    bigrams: bool = True,
) -> DataFrame:
    """Counts of lower-cased unigrams and bigrams per row: ``(key, *carry, term, count)``.

    ``carry`` columns must be functions of the key (they ride along in the
    grouping). Unless the input is already hash-partitioned by ``key``, it is
    repartitioned by key first so the grouping, and later per-row steps,
    need no further shuffle. Rows without tokens produce no rows.
    """
    base = df.select(key, *carry, text_col)
    if not partitioned_by_key:
        base = base.repartition(key)
    toks = tokens(F.col(text_col))
    terms = unigrams_and_bigrams(toks) if bigrams else toks
    exploded = base.select(key, *carry, F.explode(terms).alias("term"))
    return exploded.groupBy(key, *carry, "term").agg(F.count(F.lit(1)).alias("count"))


def smoothed_idf(df_col, n_fit: int):
    """``ln((1 + n) / (1 + df)) + 1``."""
    return F.log((F.lit(float(n_fit)) + 1.0) / (df_col.cast("double") + 1.0)) + 1.0


def document_frequencies(counts: DataFrame) -> DataFrame:
    """``(term, cf, df)`` over a counts table: total occurrences and rows containing the term."""
    return counts.groupBy("term").agg(
        F.sum("count").cast("long").alias("cf"), F.count(F.lit(1)).cast("long").alias("df")
    )


def with_consecutive_ids(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number rows 0, 1, ... in ``order_col`` order without gathering them in
    one task: a range-partitioned sort, then per-partition offsets."""
    ordered = df.orderBy(order_col)
    schema = ordered.schema.add(id_col, "long", False)
    rdd = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    return df.sparkSession.createDataFrame(rdd, schema)


def fit_vocabulary(counts: DataFrame, n_fit: int, max_terms: int | None = DEFAULT_MAX_TERMS) -> FittedVocabulary:
    """Keep the ``max_terms`` terms with the highest total count (ties by term,
    code-point order) and give them ids in term order and smoothed IDF.

    ``n_fit`` is the number of fit rows, including rows with no tokens.
    With ``max_terms=None`` every term is kept.
    """
    return choose_terms(document_frequencies(counts), n_fit, max_terms)


def choose_terms(stats: DataFrame, n_fit: int, max_terms: int | None = DEFAULT_MAX_TERMS) -> FittedVocabulary:
    """As ``fit_vocabulary``, from the totals ``(term, cf, df)``."""
    if max_terms is not None:
        # A top-N: each task keeps its best N, one task merges them.
        stats = stats.orderBy(F.desc("cf"), F.asc("term")).limit(max_terms)
        order = Window.orderBy("term")
        stats = stats.withColumn("term_id", (F.row_number().over(order) - 1).cast("long"))
    else:
        stats = with_consecutive_ids(stats, "term", "term_id")
    terms = stats.select(
        "term", "term_id", "cf", "df", smoothed_idf(F.col("df"), n_fit).alias("idf")
    )
    return FittedVocabulary(terms=terms, n_fit=n_fit, max_terms=max_terms)


def weigh(counts: DataFrame, vocab: DataFrame, key: str, broadcast_vocab: bool = True) -> DataFrame:
    """Unit-length TF-IDF postings ``(key, term, weight)`` of counted rows.

    Out-of-vocabulary terms are dropped before normalising; rows left with
    no term produce no postings. The vocabulary side is broadcast, which is
    safe because it is capped at ``max_terms`` rows.
    """
    v = vocab.select("term", "idf")
    if broadcast_vocab:
        v = F.broadcast(v)
    raw = counts.join(v, "term").select(key, "term", (F.col("count") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("w") / norm).alias("weight"))


def query_vectors(queries: DataFrame, qid: str, text_col: str, vocab: DataFrame) -> DataFrame:
    """Unit-length query weights ``(qid, term, qweight)`` under a fitted vocabulary."""
    counts = term_counts(queries, qid, text_col)
    return weigh(counts, vocab, qid).withColumnRenamed("weight", "qweight")
