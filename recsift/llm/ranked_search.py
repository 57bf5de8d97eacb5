"""Ranked lexical search: the best documents for each of many queries.

Every term a query shares with a document adds to the document's score: the
more, the rarer the term is and the more often the document says it for its
length. Scores are whole numbers, computed exactly.

Scoring every document for every query would mostly compute scores that can't
win. So a task gathers its documents in shards and keeps a posting list for
each term of the queries. A list is clustered: similar documents stand
together in a block, and the block stores, for each term that queries with the list's term can ask for,
the largest weight any of its documents has. These maxima add up to a score that no
document of the block can exceed. A block is skipped only if that sum is below the worst of
the best ``k`` scores found so far; the documents of all others are scored in full. A query
reads its lists from the strongest term to the weakest, and stops once the terms left can't make a winner. The best
scores found carry over from one shard to the next, so later shards are
mostly skipped.

The text of each document is read once and moved nowhere; what is shuffled
are the best ``k`` of each query and task. Queries are answered in blocks
of bounded size, with one pass over the documents for each.

Null texts and those without a term match nothing and don't count as
documents. Rows without a doc_id are left out. Rows that repeat a doc_id are documents of their own.
Query rows that share an id, null included, are one query with the terms of
all. Queries without a known term have no hits. Equal scores are ordered by
doc_id. Extra columns are ignored.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import documents, whole_text, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A term is a run of ASCII letters and digits and of anything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for bytes: what isn't part of a term becomes a space.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: How much a document's length counts, in percent.
LENGTH = 90
#: Documents that make a shard, and about how many of them share a block of a posting list.
SHARD, BLOCK = 4096, 32
#: Terms of all queries answered in one pass over the documents, about, and of those scored together.
PASS_TERMS, TOGETHER = 1_000_000, 4096
#: Directions along which documents are compared when lists are clustered.
DIRECTIONS = 16


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A-Z are lower-cased."""
    return (text or "").encode().lower().translate(_SPACED).split()


def count_terms(text: Column, known: list[bytes]) -> Column:
    """How many terms a text has, which of the ``known`` ones (by position), and how often each."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = {t: k for k, t in enumerate(known)}
        for batch in batches:
            sizes, found = [], []
            for text in batch:
                words = terms(text.as_py())
                sizes.append(len(words))
                counts = Counter(map(place.get, words))
                counts.pop(None, None)
                found.append(counts)
            ends = pa.array(np.cumsum([0] + [len(c) for c in found], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array([x for c in found for x in part(c)], kind)) for part, kind in ((Counter.keys, pa.int32()), (Counter.values, pa.int64()))]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "counts"])

    return F.arrow_udf(run, "n bigint, terms array<int>, counts array<bigint>")(text)


class Shard:
    """Some documents' weights, and posting lists in blocks of similar documents."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int) -> None:
        self.ids, self.weights = ids, np.zeros((len(ids), n_terms))  # whole numbers below 2^53 are exact as doubles
        self.weights[row, term] = weight
        self.largest = self.weights.max(axis=0, initial=0)
        order = np.argsort(term, kind="stable")
        self.members = np.split(row[order], np.searchsorted(term[order], np.arange(1, n_terms)))
        directions = np.random.default_rng(7).standard_normal((n_terms, DIRECTIONS))
        self.place = self.weights @ directions
        self.place /= np.maximum(np.linalg.norm(self.place, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def list_of(self, term: int, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents block by block, where each block starts, and its largest weight for each of ``columns``."""
        if term not in self.blocks:
            members = self.members[term]
            middles = self.place[members[:: BLOCK]]
            nearest = (self.place[members] @ middles.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            members, starts = members[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.blocks[term] = members, starts, np.maximum.reduceat(self.weights[np.ix_(members, columns)], starts, axis=0)
        return self.blocks[term]


class Searcher:
    """Answers a fixed set of queries over one shard after the other."""

    def __init__(self, queries: list[np.ndarray], k: int) -> None:
        """``queries``: the terms of each, as positions among all."""
        self.k, self.groups = k, []
        group: list[int] = []
        held: set[int] = set()
        for q in sorted(range(len(queries)), key=lambda q: queries[q].tolist()):
            if group and len(held | set(queries[q].tolist())) > TOGETHER:
                self.groups.append((group, np.array(sorted(held))))
                group, held = [], set()
            group.append(q)
            held |= set(queries[q].tolist())
        if group:
            self.groups.append((group, np.array(sorted(held), np.int64)))
        self.queries = queries
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]  # scores and ids, best first

    def read(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        """Search a shard: document ``row`` has this ``weight`` for that ``term``."""
        for group, held in self.groups:
            at = np.minimum(np.searchsorted(held, term), max(0, len(held) - 1))
            here = held[at] == term if len(held) else np.zeros(len(term), bool)
            shard = Shard(ids, row[here], at[here], weight[here], len(held))
            own = {q: np.searchsorted(held, self.queries[q]) for q in group}
            asked: dict[int, set[int]] = {}
            for terms in own.values():
                for t in terms.tolist():
                    asked.setdefault(t, set()).update(terms.tolist())
            columns = {t: np.array(sorted(c)) for t, c in asked.items()}
            for q, terms in own.items():
                self._search(q, terms, shard, columns)

    def _search(self, q: int, terms: np.ndarray, shard: Shard, columns: dict[int, np.ndarray]) -> None:
        largest = shard.largest[terms]
        order = np.argsort(-largest, kind="stable")
        left = np.cumsum(largest[order][::-1])[::-1]  # the most that this term and all after it can add
        seen = np.zeros(len(shard.ids), bool)
        for t, most, own in zip(terms[order].tolist(), left, largest[order]):
            scores, ids = self.best[q]
            least = scores[-1] if len(scores) == self.k else 1
            if own == 0 or most < least:
                return
            members, starts, maxima = shard.list_of(t, columns[t])
            bound = maxima[:, np.searchsorted(columns[t], terms)].sum(axis=1)
            new = members[np.repeat(bound >= least, np.diff(np.append(starts, len(members))))]
            new = new[~seen[new]]
            if not len(new):
                continue
            seen[new] = True
            found = shard.weights[np.ix_(new, terms)].sum(axis=1)
            new, found = new[found >= least], found[found >= least]
            scores, ids = np.concatenate([scores, found]), np.concatenate([ids, shard.ids[new]])
            top = np.lexsort((ids, -scores))[: self.k]
            self.best[q] = scores[top], ids[top]


def search_counted(counted: DataFrame, queries: list[np.ndarray], n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): the best ``k`` documents of each task for each query.

    ``counted`` has doc_id and what ``count_terms`` returns.
    """
    filled = counted.filter("n > 0")
    n_docs, length = filled.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = filled.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toPandas()
    rarity = np.zeros(n_terms, np.int64)
    rarity[held["term"]] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held["n"] + 1)))
    shared = counted.sparkSession.sparkContext.broadcast((queries, rarity))
    whole = lambda c: c.cast("decimal(19,0)")  # the product may pass 64 bits
    share = F.lit(100 - LENGTH) + F.floor(whole(LENGTH * F.col("n")) * whole(F.lit(n_docs)) / whole(F.lit(length or 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity = shared.value
        searcher = Searcher(queries, k)
        for shard in shards(batches):
            sizes = shard["terms"].combine_chunks().value_lengths().to_numpy()
            term, count = (shard[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            weight = rarity[term] * (1_000_000_000 * count // (1000 * count + 8 * shard["share"].to_numpy()[row]))
            searcher.read(shard["doc_id"].to_numpy(), row, term, weight)
        query = np.repeat(np.arange(len(queries)), [len(ids) for _, ids in searcher.best])
        scores, ids = (np.concatenate([b[x] for b in searcher.best] or [np.zeros(0)]).astype(np.int64) for x in (0, 1))
        yield pa.record_batch({"query": query, "doc_id": ids, "score": scores})

    asked = filled.filter("size(terms) > 0 and doc_id is not null").select(F.col("doc_id").cast("bigint"), share.cast("bigint").alias("share"), "terms", "counts")
    return asked.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``SHARD`` rows; the last has fewer."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            part = batch.slice(0, SHARD - sum(map(len, waiting)))
            waiting.append(part)
            batch = batch.slice(len(part))
            if sum(map(len, waiting)) == SHARD:
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def search(docs: DataFrame, queries: DataFrame, query_id: str, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score) of the best ``k`` of ``docs`` (doc_id, text) for each of ``queries`` (query_id, text)."""
    spark = docs.sparkSession
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = written(queries.select(F.col(query_id), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct())
    passes = asked.count() // PASS_TERMS + 1

    def answered(number: int) -> DataFrame:
        rows = asked.filter(F.pmod(F.xxhash64(query_id), F.lit(passes)) == number).groupBy(query_id).agg(F.array_sort(F.collect_list("term")).alias("terms")).collect()
        known = sorted({t for row in rows for t in row["terms"]})
        place = {t: n for n, t in enumerate(known)}
        own = [np.array([place[t] for t in row["terms"]], np.int64) for row in rows]
        counted = written(docs.select("doc_id", count_terms(whole_text(), [t.encode() for t in known]).alias("c")).select("doc_id", "c.*"))
        names = spark.createDataFrame([(n, row[query_id]) for n, row in enumerate(rows)], f"query bigint, {query_id} {asked.schema[query_id].dataType.simpleString()}")
        found = search_counted(counted, own, len(known), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(F.broadcast(names), "query").select(query_id, "rank", "doc_id", "score")

    return reduce(DataFrame.union, map(answered, range(passes)))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    return search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), "item_id")
