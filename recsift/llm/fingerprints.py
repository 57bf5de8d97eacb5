"""I-Match fingerprints: digests of a text's telling terms.

Very common terms say little about a text, and rare ones change with every
edit. The lexicon keeps the terms between: those found in a chosen share of
all documents. A text's distinct lexicon terms, sorted and hashed, make its
fingerprint. Since one changed term changes a hash, several lexicons are used,
each leaving out a random part of the terms; the share of equal hashes tells
how alike two texts are.

Because a lexicon term occurs in at least that share of documents, the lexicon
can't hold more than (mean distinct terms of a document) / (share) terms,
however many documents there are. It travels as a bit table inside the query
plan, so looking terms up needs no join.

Null texts count as empty. Texts without a lexicon term are hashed by all of
their terms. Rows without a doc_id come after all others. Extra columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, documents, sha256_hex, whole_text

#: Shares of all documents between which a term's document count must lie:
#: inverse document frequencies, as natural logarithms, from 1.6 to 6.2.
LEAST_SHARE, MOST_SHARE = 0.002, 0.2
#: Randomised lexicons, and one in how many terms each of them leaves out.
LEXICONS, LEFT_OUT = 8, 8
#: Slots of the lexicon's bit table. Another term shares a lexicon term's slot with a probability under 0.1.
SLOTS = 1 << 20
#: Documents that stand together, about, while each is paired with the next; groups at most.
TOGETHER, MOST_GROUPS = 1000, 20_000


def distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("int")


def lexicon(docs: DataFrame) -> list[int]:
    """A bit per slot, set where a term of the chosen band falls, in 64-bit integers."""
    counted = docs.select(F.explode(distinct_terms(whole_text())).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    n = docs.count()
    band = counted.filter((F.col("held") >= LEAST_SHARE * n) & (F.col("held") <= MOST_SHARE * n)).select(slot(F.col("term")).alias("slot")).distinct()
    words = band.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.sum(F.expr("shiftleft(1L, slot % 64)")).alias("bits"))
    table = [0] * (SLOTS // 64)
    for row in words.collect():
        table[row.word] = row.bits
    return table


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed only once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, table: list[int]) -> Column:
    """One hash for each randomised lexicon: an array of integers."""
    known = F.from_json(F.lit(str(table)), "array<bigint>")
    in_band = lambda t: F.getbit(F.get(known, F.shiftright(slot(t), 6)), slot(t) % 64) == 1
    kept = lambda hashes, k: F.filter(hashes, lambda h: F.pmod(F.shiftright(h, 7 * k), F.lit(LEFT_OUT)) != 0)
    return once(
        distinct_terms(text),
        lambda terms: once(
            F.filter(terms, in_band),
            lambda found: once(
                F.array_sort(F.transform(F.when(F.size(found) > 0, found).otherwise(terms), lambda t: F.xxhash64(t))),
                lambda hashes: F.array(*[F.xxhash64(kept(hashes, k), F.lit(k)) for k in range(LEXICONS)]),
            ),
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """The share of lexicons by which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(LEXICONS)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next``, these columns of the next row by falling doc_id; after the last comes the first.

    Rows are dealt into groups by ranges of doc_id whose upper ends are ids
    that occur. The row at an upper end is what follows the last row of the
    group above, so it visits that group as a guest, and each text moves once.
    """
    n, last = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    groups = min(MOST_GROUPS, n // TOGETHER + 1)
    ends = docs.agg(F.percentile_approx("doc_id", [(k + 1) / groups for k in range(groups)], F.lit(10 * groups))).first()[0] or []
    ends = sorted({*ends, *([last] if last is not None else [])})
    bounds = F.from_json(F.lit(str(ends)), "array<bigint>")
    # the number of ends below the id, by halving
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, len(ends)).bit_length()))])
    reaches = lambda end: (end <= len(ends)) & (F.get(bounds, end - 1) < F.col("doc_id"))
    below = F.aggregate(steps, F.lit(0), lambda found, step: F.when(reaches(found + step), found + step).otherwise(found))
    own = docs.withColumn("_group", F.when(F.col("doc_id").isNull(), 0).otherwise(below))
    at_end = F.col("doc_id") == F.get(bounds, F.col("_group"))
    places = F.when(at_end, F.array(F.struct(F.col("_group").alias("g"), F.lit(False).alias("guest")), F.struct(((F.col("_group") + 1) % max(1, len(ends))).alias("g"), F.lit(True).alias("guest"))))
    dealt = own.withColumn("_place", F.explode(F.coalesce(places, F.array(F.struct(F.col("_group").alias("g"), F.lit(False).alias("guest"))))))
    order = Window.partitionBy("_place.g").orderBy("_place.guest", F.col("doc_id").desc_nulls_last())
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter("not _place.guest").drop("_group", "_place")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change when half of a text is replaced."""
    docs = documents(spark, tables_dir).select("doc_id", whole_text().alias("text"))
    table = lexicon(docs)
    paired = with_next(docs.withColumn("print", fingerprint(F.col("text"), table)), ["text", "print"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half))
    changed = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", F.col("next.print").alias("next_print"), edited.alias("edited"))
    changed = changed.withColumn("edited_print", fingerprint(F.col("edited"), table))
    written = lambda c: F.array_join(F.transform(c, lambda h: F.lower(F.hex(h))), "-")
    return changed.select(
        "doc_id", "n_chars", sha256_hex(F.col("edited")).alias("edited_sha256"), written("print").alias("fingerprint"), written("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), F.coalesce(likeness(F.col("print"), F.col("next_print")), F.lit(0.0)).alias("near_next"),
    )
