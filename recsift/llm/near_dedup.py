"""Near-duplicate groups by tensored minhash banding.

A document is its set of distinct shingles, runs of four words unless asked
otherwise, and two documents are
linked when their sets' Jaccard similarity is at least 0.8. To find pairs
without comparing all, documents with equal keys meet in a bucket. Keys made
of more minhashes keep chance meetings rare, but then many keys are needed to
miss no pair. Here keys are *pairs*: every one of 9 short hashes of one
collection with every one of 9 of another gives 81 keys of 6 minhashes from
54 minhashes in all, where separate keys would take 486. A pair with
similarity 0.8 shares a key with probability 0.997.

Every candidate is confirmed on the full sets. Buckets can be large, so they
are never expanded into pairs. First, each member is compared with the first
of its bucket, and linked members are merged into components; that settles
groups of copies, however large. In buckets that still hold several
components, all pairs of members are compared if the bucket is small. A large
one mostly holds different texts with a long passage in common. Similar sets
must also share one of their rarest shingles, which such a passage hasn't, so
the members of large buckets meet again in buckets of those. Buckets that are
large even then, such as pages of one template, are cut into parts, and every
two parts are compared in full. So every pair that shares a key is compared or
already in one component.

Documents with equal sets count as one until the end. Words are what lies
between ASCII white space; only A-Z are lower-cased. With fewer words than a
shingle has, the whole sequence is the one shingle. Null, empty and blank texts have
no shingles and are linked with nothing. Rows that repeat a doc_id share its
group; rows without one have none. Extra columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, saved, settled, whole_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in a shingle, if not said otherwise, and at most.
SHINGLE, LONGEST = 4, 16
#: Short hashes in each of the two collections, and minhashes in each of them.
COLLECTION, MINHASHES = 9, 3
#: Bits kept of each minhash, and how many of all kept bits may differ before a
#: pair isn't worth a look at its full sets. At similarity 0.8, 22 differ on
#: average, and more than 48 with a probability below 0.001.
BITS, MOST_DIFFERENT = 4, 48
#: Most members of a small bucket.
SMALL = 16
#: Members in each part of a large bucket and shingles of all of them, at most, about; shingles counted at once when two parts are compared.
PART, PART_SHINGLES, COUNTED = 1024, 1 << 19, 4096
#: Least similarity of linked documents, in percent.
SIMILARITY = 80

_RANDOM = np.random.default_rng(7)
_WORD_FACTORS = _RANDOM.integers(1, 2**63, LONGEST, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**63, 2 * COLLECTION * MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_hashes(text: str | None, known: dict[bytes, int], length: int = SHINGLE) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < length:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)], np.uint64)
    hashes = np.array([known[w] for w in words], np.uint64)
    n = len(hashes) - length + 1
    return np.unique(mixed(sum(mixed(hashes[k : k + n]) * f for k, f in enumerate(_WORD_FACTORS[:length]))))


def _sketch(batches: Iterator[pa.Array], length: int) -> Iterator[pa.Array]:
    for batch in batches:
        sizes, contents, known = [], [], WordHashes()
        least = np.zeros((len(batch), len(_FACTORS)), np.uint64)
        for row, text in enumerate(batch):
            shingles = shingle_hashes(text.as_py(), known, length)
            sizes.append(len(shingles))
            contents.append(xxhash.xxh128_digest(shingles.tobytes()))
            if len(shingles):
                least[row] = np.min([(shingles[k : k + 4096] * _FACTORS[:, None]).min(axis=1) for k in range(0, len(shingles), 4096)], axis=0)
        least = mixed(least + np.arange(least.shape[1], dtype=np.uint64))
        halves = mixed(least.reshape(len(batch), -1, MINHASHES).sum(axis=2, dtype=np.uint64)).astype(np.int64)
        places = np.arange(least.shape[1], dtype=np.uint64)
        bits = np.stack([((least >> np.uint64(b) & np.uint64(1)) << places).sum(axis=1, dtype=np.uint64) for b in range(BITS)], axis=1).astype(np.int64)
        arrays = [pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())) for x in (halves, bits)]
        yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), *arrays], ["n_shingles", "content", "halves", "bits"])


def _sets(batches: Iterator[pa.Array], length: int) -> Iterator[pa.Array]:
    for batch in batches:
        known = WordHashes()
        found = [shingle_hashes(t.as_py(), known, length).astype(np.int64) for t in batch]
        ends = np.cumsum([0] + [len(s) for s in found], dtype=np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))


def sketch(text: Column, length: int = SHINGLE) -> Column:
    """Size, digest, short hashes and compared bits of a text's shingle set."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _sketch(batches, length)

    return F.arrow_udf(run, "n_shingles bigint, content binary, halves array<bigint>, bits array<bigint>")(text)


def shingle_set(text: Column, length: int = SHINGLE) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _sets(batches, length)

    return F.arrow_udf(run, "array<bigint>")(text)


def table_keys(halves: Column) -> Column:
    """Every hash of the first collection combined with every one of the second."""
    first, second = F.slice(halves, 1, COLLECTION), F.slice(halves, COLLECTION + 1, COLLECTION)
    return F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node on an edge (a, b); a component's name is its least node.

    Alternates two steps that hang nodes under their least neighbour until
    every component is a star around its least node.
    """
    edges, before = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.distinct()
        under = wide.groupBy("a").agg(F.min("b").alias("m"))
        edges = settled(wide.join(under, "a").select("b", "m").filter("b <> m").union(under).toDF("a", "b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now


def promising(a: str, b: str) -> Column:
    """Can two sets be similar enough, by their sizes and the kept bits of their minhashes?"""
    size = lambda x: F.col(f"{x}_n")
    apart = sum((F.bit_count(F.col(f"{a}_bits")[k].bitwiseXOR(F.col(f"{b}_bits")[k])) for k in range(BITS)), F.lit(0))
    return (F.least(size(a), size(b)) * 100 >= F.greatest(size(a), size(b)) * SIMILARITY) & (apart <= MOST_DIFFERENT)


def similar(a: str, b: str) -> Column:
    """Are the full sets similar enough?"""
    both = F.size(F.array_intersect(f"{a}_shingles", f"{b}_shingles"))
    return both * 100 >= (F.size(f"{a}_shingles") + F.size(f"{b}_shingles") - both) * SIMILARITY


def _joined(block: pa.Table) -> pa.Table:
    """Links (a, b) that join all components with similar members in a block (set_id, component, shingles)."""
    ids, component = block["set_id"].combine_chunks(), block["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    sets = block["shingles"].combine_chunks()
    size = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(ids)), size)
    _, shingle, held = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = held[shingle] > 1
    row, shingle = row[shared], (np.cumsum(held > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    both = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COUNTED):
        here = slice(*np.searchsorted(shingle, (start, start + COUNTED)))
        has = np.zeros((len(ids), COUNTED), np.float32)
        has[row[here], shingle[here] - start] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    linked = (both * 100 >= (size[:, None] + size - both) * SIMILARITY) | (component[:, None] == component)
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before, least = least, np.where(linked, least, len(ids)).min(axis=1)
    new = np.flatnonzero(component != component[least])
    return pa.table({"a": ids.take(pa.array(least[new])), "b": ids.take(pa.array(new))})


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """(key, set_id): the shingles by which sets (set_id, shingles) can find all similar ones.

    Two similar sets share at least ``SIMILARITY`` percent of either. Leave
    out one shingle less than that of each, the most frequent first, and they still share one.
    """
    rows = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    held = rows.groupBy("key").agg(F.count(F.lit(1)).alias("held"))
    ordered = rows.join(held, "key").groupBy("set_id", "n").agg(F.array_sort(F.collect_list(F.struct("held", "key"))).alias("keys"))
    needed = F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100).cast("int") + 1
    return ordered.select(F.explode(F.slice("keys", F.lit(1), needed)).alias("k"), "set_id").filter("k.held > 1").select("k.key", "set_id")


def near_groups(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text), by shingles of ``length`` words."""
    sketches = settled(docs.select("doc_id", sketch(whole_text(), length).alias("s")).select("doc_id", "s.*"))
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    one = filled.groupBy("content").agg(F.min(F.struct("doc_id", "n_shingles", "bits", "halves")).alias("s"))
    distinct = one.select(F.col("s.doc_id").alias("set_id"), F.col("s.n_shingles").alias("n"), "s.bits", "s.halves")
    side = lambda x: distinct.select(F.col("set_id").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("n", "bits")])
    members = distinct.select("set_id", F.explode(table_keys(F.col("halves"))).alias("key"))
    firsts = members.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).filter("first < last")
    members = settled(members.join(firsts, "key").select("key", "set_id", "first"))
    wanted = members.select(F.col("set_id").alias("doc_id")).distinct()
    sets = saved(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("set_id"), shingle_set(whole_text(), length).alias("shingles")))
    shingles = lambda x: sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"{x}_shingles"))

    def links(pairs: DataFrame) -> DataFrame:
        return settled(pairs.join(shingles("a"), "a").join(shingles("b"), "b").filter(similar("a", "b")).select("a", "b"))

    # First, every member of a bucket is compared with the bucket's first.
    pairs = members.filter("first < set_id").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    components = connected_components(links(pairs.join(side("a"), "a").join(side("b"), "b").filter(promising("a", "b")).select("a", "b")))

    def unsettled(members: DataFrame) -> DataFrame:
        """Members of buckets that still hold several components; of buckets with the same members, one."""
        placed = members.select("key", "set_id").join(components, members["set_id"] == components["node"], "left").select("key", "set_id", F.coalesce("component", "set_id").alias("component"))
        buckets = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("who"))
        buckets = buckets.filter("low < high").groupBy("low", "high", "size", "who").agg(F.min("key").alias("key"))
        return settled(placed.join(buckets.select("key", "size"), "key"))

    def in_pairs(placed: DataFrame) -> DataFrame:
        """Links between the components of small buckets."""
        facing = placed.select("key", F.col("set_id").alias("b"), F.col("component").alias("b_component"))
        pairs = placed.withColumnRenamed("set_id", "a").join(facing, "key").filter("a < b and component <> b_component").select("a", "b").distinct()
        return links(pairs.join(side("a"), "a").join(side("b"), "b").filter(promising("a", "b")).select("a", "b"))

    # Then, in buckets that still hold several components, all pairs of the small ones.
    placed = unsettled(members)
    more = in_pairs(placed.filter(F.col("size") <= SMALL))

    # Members of large ones meet again in buckets of their rarest shingles.
    placed = unsettled(rarest_shingles(placed.filter(F.col("size") > SMALL).select("set_id").distinct().join(sets, "set_id")))
    more = more.union(in_pairs(placed.filter(F.col("size") <= SMALL)))

    # Last, all parts of those that are large even then with each other.
    placed = placed.filter(F.col("size") > SMALL)
    lengths = placed.join(distinct.select("set_id", "n"), "set_id").groupBy("key").agg(F.sum("n").alias("length"))
    placed, parts = placed.join(lengths, "key"), F.ceil(F.greatest(F.col("size") / PART, F.col("length") / PART_SHINGLES))
    faced = placed.withColumn("part", F.pmod(F.xxhash64("set_id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
    blocks = faced.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "set_id", "component").join(sets, "set_id")
    kind = sets.schema["set_id"].dataType.simpleString()
    more = more.union(blocks.groupBy("key", "low", "high").applyInArrow(_joined, f"a {kind}, b {kind}"))
    components = connected_components(more.union(components.toDF("a", "b")))

    # Equal sets belong together; between different ones the links decide.
    own = filled.groupBy("content").agg(F.min("doc_id").alias("set_id"))
    own = own.join(components, own["set_id"] == components["node"], "left").select("content", F.coalesce("component", "set_id").alias("set_id"))
    grouped = sketches.join(own, "content", "left")
    return grouped.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(F.col("doc_id")).alias("component_id"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; the smallest id of each stays."""
    return near_groups(documents(spark, tables_dir)).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def keep_one_per_group(docs: DataFrame, length: int = SHINGLE) -> DataFrame:
    """``docs`` without those that have a near duplicate with a smaller id."""
    others = near_groups(docs, length).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
