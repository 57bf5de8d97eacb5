"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words, and so each of its documents an
expected number of copies: the target over the source's size. Documents of a
source are laid end to end, each as long as its expected copies. A ruler with
a mark at every whole number, shifted by one random offset, is laid beside
them, and a document is emitted once for each mark that falls on it.

Documents lie in order of size, so marks spread evenly over long and short
ones and the words taken come close to the target. Positions are found
without passing a source through one task: documents are counted by
(source, size class, hash slot), a running sum over those counts gives each
slot its start, and only the rows of a slot are ranked.

Null texts have size 0; a null source is a source of its own, the last one.
Repeated rows count as documents of their own. Extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, documents, saved, whole_text

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: No source's target exceeds its size times this, nor a document's copies this.
MAX_COPIES = 3
#: Hash slots that each size class of a source is split into.
SLOTS = 256


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source. ``sizes`` has (source, source_size), a row per source.

    Together the targets make up all words. Where a source's share would
    exceed its limit, it gets the limit and the rest is shared again by
    weight. That ends at ``least(limit, level * weight)`` for one common
    level, found here from running sums over the sources in the order in
    which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - before) / rest
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def with_copies(docs: DataFrame, seed: int = 42, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` (doc_id, source, _size and any others) plus _source_size, _target and _copies."""
    slot = [F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_key"), F.floor(F.log2(F.col("_size") + 1) * 8).alias("_class")]
    keyed = docs.select("*", *slot, F.xxhash64("doc_id", F.lit(seed)).alias("_order")).withColumn("_slot", F.shiftright("_order", 56) + SLOTS // 2)
    counts = keyed.groupBy("_key", "_class", "_slot").agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_words"), F.max("source").alias("source"))
    counts = saved(counts)
    sizes = counts.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, max_copies).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_key"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target")
    )
    running = Window.partitionBy("_key").orderBy("_class", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_key", "_class", "_slot", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start")).join(targets, "_key")
    within = Window.partitionBy("_key", "_class", "_slot").orderBy("_order", "doc_id", "_size")
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    offset = F.shiftrightunsigned(F.xxhash64("_key", F.lit(seed)), 11) / float(2**53)
    marks = lambda position: F.floor(rate * position + offset)
    return (
        keyed.withColumn("_rank", F.row_number().over(within))
        .join(starts, ["_key", "_class", "_slot"])
        .withColumn("_position", F.col("_start") + F.col("_rank"))
        .withColumn("_copies", F.least(marks(F.col("_position")) - marks(F.col("_position") - 1), F.ceil(rate)))
        .select(*[keyed[c] for c in docs.columns], "_source_size", "_target", "_copies")
    )


def word_count(text):
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed corpus: each document's row as many times as the mix takes it."""
    whole = docs.select("doc_id", "source", word_count(whole_text()).alias("_size"), F.struct("*").alias("row"))
    mixed = with_copies(whole, seed).filter("_copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = saved(documents(spark, tables_dir).select("doc_id", "source", word_count(whole_text()).alias("_size")))
    return with_copies(sized).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).alias("taken"),
    )
