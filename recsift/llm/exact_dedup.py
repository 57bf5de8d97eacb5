"""Exact de-duplication by content-defined chunk recipes.

A text is cut where its own characters say so, so equal passages give equal
chunks. Each chunk gets an identifier, and a document becomes its *recipe*:
the ordered list of its chunks' identifiers. Two documents are equal exactly
when their recipes are, so after the chunks have been compared once, only
short recipes travel between executors, however long the documents are.

A chunk's identifier is its 64-bit hash. One pass over the distinct chunks
verifies which hashes stand for a single text. The few that don't (about
n² / 2^65 of n chunks) are spelled out in the recipes, so a collision can
never merge different documents.

Null texts count as empty, and all empty texts are equal. Rows without an id
are grouped like any other but are never the row that stays while another
has an id. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, saved, sha256_hex, whole_text

#: Characters of the smallest and largest chunk that isn't a document's last.
MIN_CHUNK, MAX_CHUNK = 1024, 8192


def _cut_class(remainder: int) -> str:
    """Letters, digits and spaces whose code point leaves this remainder by 4."""
    return "[" + "".join(c for c in map(chr, range(32, 123)) if (c.isalnum() or c == " ") and ord(c) % 4 == remainder) + "]"


#: A chunk ends after five characters of these classes in a row (about one
#: place in a thousand), or at its largest size.
_CUT = "".join(_cut_class(r) for r in (1, 0, 2, 1, 0))
CHUNK = f"(?s).{{{MIN_CHUNK - 5},{MAX_CHUNK - 5}}}?{_CUT}|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The text's content-defined chunks in order; concatenated, they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def shared_hashes(docs: DataFrame, hash_of=F.xxhash64) -> list[int]:
    """Hashes that stand for more than one chunk text, found by comparing the
    distinct chunks themselves."""
    distinct = docs.select(F.explode(chunks(whole_text())).alias("chunk")).select(hash_of("chunk").alias("hash"), "chunk").distinct()
    return [r.hash for r in distinct.groupBy("hash").count().filter("count > 1").select("hash").collect()]


def recipe(text: Column, ambiguous: list[int], hash_of=F.xxhash64) -> Column:
    """The ordered chunk identifiers of a text: (hash, text if the hash is ambiguous)."""
    def identifier(chunk: Column) -> Column:
        known = F.struct(hash_of(chunk).alias("hash"))
        if not ambiguous:
            return known
        return F.struct(hash_of(chunk).alias("hash"), F.when(hash_of(chunk).isin(ambiguous), chunk).otherwise("").alias("text"))

    return F.transform(chunks(text), identifier)


def exact_groups(docs: DataFrame, hash_of=F.xxhash64) -> DataFrame:
    """One row per document: its group's kept id and size, and the text's digest."""
    recipes = saved(docs.select("doc_id", recipe(whole_text(), shared_hashes(docs, hash_of), hash_of).alias("recipe"), sha256_hex(whole_text()).alias("text_sha256")))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One whole row of each group of equal texts: the one with the largest id.

    Copies are merged within each task before anything is sent on, so a text
    held by a third of all rows costs one row per task.
    """
    keyed = docs.select(recipe(whole_text(), shared_hashes(docs)).alias("_recipe"), F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.coalesce(docs["doc_id"], F.lit(-(2**63))).alias("_id"))
    return keyed.groupBy("_recipe").agg(F.max_by("_row", "_id").alias("_row")).select("_row.*")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts over the whole corpus; the largest id of each stays."""
    return exact_groups(documents(spark, tables_dir))
