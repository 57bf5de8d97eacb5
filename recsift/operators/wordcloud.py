"""Word and phrase frequencies behind a word cloud.

Rules:

* Words are runs matching ``\\w[\\w']*``; a final ``'s`` is removed and
  all-digit words are dropped.
* Stop words (case-insensitive) are left out; by default Spark's English
  list.
* Case variants of a word are counted together and shown in their commonest
  casing (ties to the smaller text). A word ending in ``s`` (not ``ss``) is
  folded into its singular when the singular also occurs.
* Two neighbouring words, neither a stop word, form a phrase when their
  Dunning log-likelihood ratio exceeds the threshold (30); the phrase is
  then counted and its count taken off both words. Words left at zero or
  below are dropped.
* The ``max_words`` most frequent entries are kept, each relative to the
  largest.

Pairs are formed within a row, never across rows. Everything is a
distributed aggregate or join; only the final top list is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .indexing import materialize

WORD_PATTERN = r"(?U)\w[\w']*"


def default_stop_words() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def _words(text: Column) -> Column:
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    stripped = F.transform(
        raw, lambda w: F.when(F.lower(w).endswith("'s"), w.substr(F.lit(1), F.length(w) - 2)).otherwise(w)
    )
    return F.filter(stripped, lambda w: ~w.rlike(r"(?U)^\d+$") & (F.length(w) > 0))


def _fuse(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold plurals and case variants.

    ``counts`` is ``(lw, w, c)`` (lower-case key, surface form, count).
    Returns ``(fused, forms)``: ``fused(key, std, total)`` one row per
    folded key with its commonest surface form, and ``forms(lw, key)``
    mapping every original lower-case key to its folded key.
    """
    keys = counts.select("lw").distinct()
    singular = F.expr("substring(lw, 1, length(lw) - 1)")
    plural = keys.where(F.col("lw").endswith("s") & ~F.col("lw").endswith("ss")).withColumn("single", singular)
    plural = plural.join(keys.withColumnRenamed("lw", "single"), "single", "left_semi")
    forms = keys.join(plural, "lw", "left").select("lw", F.coalesce(F.col("single"), F.col("lw")).alias("key"))
    moved = counts.join(forms, "lw").select(
        "key",
        F.when(F.col("key") != F.col("lw"), F.expr("substring(w, 1, length(w) - 1)")).otherwise(F.col("w")).alias("w"),
        "c",
    )
    per_form = moved.groupBy("key", "w").agg(F.sum("c").alias("c"))
    w_rank = Window.partitionBy("key").orderBy(F.desc("c"), F.asc("w"))
    ranked = per_form.withColumn("_r", F.row_number().over(w_rank)).withColumn("total", F.sum("c").over(Window.partitionBy("key")))
    fused = ranked.where(F.col("_r") == 1).select("key", F.col("w").alias("std"), "total")
    return fused, forms


def _loglik(k: Column, n: Column, x: Column) -> Column:
    return F.log(F.greatest(x, F.lit(1e-10))) * k + F.log(F.greatest(F.lit(1.0) - x, F.lit(1e-10))) * (n - k)


def collocation_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio of a word pair (0 when either word
    makes up the whole text)."""
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    s = _loglik(c12, c1, p) + _loglik(c2 - c12, n - c1, p) - _loglik(c12, c1, p1) - _loglik(c2 - c12, n - c1, p2)
    return F.when((n <= c1) | (n <= c2), F.lit(0.0)).otherwise(F.lit(-2.0) * s)


def word_cloud(
    df: DataFrame,
    key: str,
    text_col: str,
    max_words: int = 200,
    stop_words: Sequence[str] | None = None,
    threshold: float = 30.0,
) -> DataFrame:
    """``(rank, term, kind, count, relative)`` of the most frequent words
    and phrases of a text column."""
    stops = sorted({s.lower() for s in (stop_words if stop_words is not None else default_stop_words())})

    def is_stop(c: Column) -> Column:
        return F.lower(c).isin(stops) if stops else F.lit(False)

    # The word lists and both count tables feed several branches of the
    # plan; materialising them keeps the text from being re-tokenised.
    words = materialize(df.select(_words(F.col(text_col)).alias("ws")))

    uni = words.select(F.explode("ws").alias("w")).where(~is_stop(F.col("w")))
    uni_counts = materialize(uni.groupBy(F.lower("w").alias("lw"), "w").agg(F.count(F.lit(1)).alias("c")))
    fused, forms = _fuse(uni_counts)
    fused, forms = materialize(fused), materialize(forms)
    n_words = fused.agg(F.sum("total")).first()[0] or 0

    n_pairs = F.greatest(F.size("ws") - 1, F.lit(0))
    pairs = words.select(
        F.explode(F.arrays_zip(F.slice("ws", 1, n_pairs).alias("a"), F.slice("ws", 2, n_pairs).alias("b"))).alias("p")
    ).where(~is_stop(F.col("p.a")) & ~is_stop(F.col("p.b")))
    pair_text = F.concat(F.col("p.a"), F.lit(" "), F.col("p.b"))
    pair_counts = materialize(pairs.groupBy(F.lower(pair_text).alias("lw"), pair_text.alias("w")).agg(F.count(F.lit(1)).alias("c")))
    pfused, _ = _fuse(pair_counts)

    std = forms.join(fused, "key").select("lw", F.col("std").alias("wstd"), F.col("total").alias("wc"))
    parts = pfused.select(
        F.col("std").alias("phrase"), F.col("total").alias("c12"),
        F.lower(F.split(F.col("std"), " ").getItem(0)).alias("l1"), F.lower(F.split(F.col("std"), " ").getItem(1)).alias("l2"),
    )
    s1 = std.select(F.col("lw").alias("l1"), F.col("wstd").alias("w1"), F.col("wc").alias("c1"))
    s2 = std.select(F.col("lw").alias("l2"), F.col("wstd").alias("w2"), F.col("wc").alias("c2"))
    cand = parts.join(s1, "l1").join(s2, "l2").withColumn("n", F.lit(n_words))
    colloc = cand.where(
        collocation_score(F.col("c12").cast("double"), F.col("c1").cast("double"), F.col("c2").cast("double"), F.col("n").cast("double"))
        > F.lit(threshold)
    )
    discount = colloc.select(F.col("w1").alias("std"), "c12").unionByName(colloc.select(F.col("w2").alias("std"), "c12"))
    discount = discount.groupBy("std").agg(F.sum("c12").alias("minus"))
    words_left = fused.join(discount, "std", "left").select(
        F.col("std").alias("term"), F.lit("word").alias("kind"), (F.col("total") - F.coalesce(F.col("minus"), F.lit(0))).alias("count")
    )
    phrases = colloc.select(F.col("phrase").alias("term"), F.lit("phrase").alias("kind"), F.col("c12").alias("count"))
    entries = words_left.unionByName(phrases).where(F.col("count") > 0)
    top = entries.orderBy(F.desc("count"), F.asc("term")).limit(max_words)
    order = Window.orderBy(F.desc("count"), F.asc("term"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "term", "kind", F.col("count").cast("long"),
        (F.col("count") / F.max("count").over(Window.partitionBy(F.lit(1)))).alias("relative"),
    )
