"""Phrase collocations: runs of two to five words that stand together more often than chance.

Counting every run of words of a large corpus in one table of strings would
move the corpus several times over. Here a run is packed into whole numbers
and counted in *counting quotient filters*, which lose nothing:

* A word's id is a 64-bit hash, seeded so that no frequent word shares its id
  with any other word of the corpus. A phrase is its words' ids side by side.
* An invertible permutation mixes the first id with all others. The top
  bits of the result, the quotient, say where in the filter the phrase stands;
  only the rest, the full remainder, is stored. Bits mark which quotients occur and
  where each one's run ends, and only counts above one take further room.
* Each task fills filters of its own, split by the first bits. Filters are
  sorted, so those of all tasks merge bit range by bit range, and every phrase
  is counted once a task before anything is shuffled, however frequent it is.

A phrase can't be more frequent than any part of it. So single words are counted first, then pairs of frequent
words, then longer runs of frequent pairs. Which words and pairs are frequent
travels as a bit table of bounded size. In a full table an infrequent run may pass for a
frequent one; it is then counted for nothing, and results stay exact.

Everything is counted for each language on its own; a null language is
``und``. Null texts count as empty, texts without words add nothing, repeated
rows count as often as they occur, and extra columns are ignored. Ties are
ordered by count, then by phrase.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents, whole_text, written
from .near_dedup import mixed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of the longest phrase, and occurrences a phrase needs.
LONGEST, LEAST = 5, 100
#: Phrases returned for each language.
TOP = 2000
#: Words counted by a task before it hands on what it has: bounds its memory.
BATCH = 1 << 21
#: Phrases merged in one group, about, if all were different.
GROUP = 1 << 21
#: Bits of the table of frequent words or pairs for each of them, and at most.
BITS_EACH, MOST_BITS = 32, 1 << 30
#: Bytes of a bit table made by one task.
PIECE = 1 << 17
#: Stands between two pieces of a text that no phrase crosses: no part of valid UTF-8.
BREAK = b"\xff"
_SPACED = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text in order, with ``BREAK`` where a piece ends; only A-Z are lower-cased."""
    return (text or "").encode().lower().translate(_SPACED).replace(BREAK, b" " + BREAK + b" ").split()


def word_id(word: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(word, seed)


class WordIds(dict):
    """Ids of words, each computed once. ``BREAK`` is 0."""

    def __init__(self, seed: int) -> None:
        self.seed = seed
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = found = word_id(word, self.seed)
        return found


class CountingQuotientFilter:
    """Phrases of ``width`` words and how often each occurs, sorted by their permuted first number."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """``keys``: a row of permuted numbers for each phrase, in order and without repetition."""
        self.keys, self.counts = keys, counts

    @staticmethod
    def permuted(phrases: np.ndarray) -> np.ndarray:
        """Mix every word's id into the first number, one to one."""
        keys = phrases.copy()
        for k in range(1, keys.shape[1]):
            keys[:, 0] = mixed(keys[:, 0] + mixed(keys[:, k] + np.uint64(k)))
        return keys

    @staticmethod
    def restored(keys: np.ndarray) -> np.ndarray:
        """The inverse of ``permuted``."""
        phrases = keys.copy()
        for k in reversed(range(1, keys.shape[1])):
            phrases[:, 0] = unmixed(phrases[:, 0]) - mixed(phrases[:, k] + np.uint64(k))
        return phrases

    @classmethod
    def count(cls, keys: np.ndarray, counts: np.ndarray) -> CountingQuotientFilter:
        """A filter of permuted phrases in any order, repeated ones added up."""
        order = np.argsort(keys[:, 0], kind="stable")
        keys, counts = keys[order], counts[order]
        same_first = keys[1:, 0] == keys[:-1, 0]
        same = same_first & (keys[1:, 1:] == keys[:-1, 1:]).all(axis=1)
        if (same_first & ~same).any():  # different phrases with an equal first number
            order = np.lexsort(keys.T[::-1])
            keys, counts = keys[order], counts[order]
            same = (keys[1:] == keys[:-1]).all(axis=1)
        starts = np.flatnonzero(np.concatenate([[True], ~same])) if len(keys) else np.zeros(0, np.int64)
        return cls(keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts)

    @classmethod
    def merged(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        return cls.count(np.concatenate([f.keys for f in filters]), np.concatenate([f.counts for f in filters]))

    def to_bytes(self, skipped: int) -> bytes:
        """The filter as bytes. The top ``skipped`` bits are equal in all phrases and left out."""
        n, width = self.keys.shape
        bits = min(56 - skipped, max(1, n.bit_length()))
        rest = 64 - skipped - bits
        first = self.keys[:, 0] & np.uint64((1 << 64 - skipped) - 1)
        quotient = (first >> np.uint64(rest)).astype(np.int64)
        occupied, ends = np.zeros(1 << bits, bool), np.diff(quotient, append=-1) != 0
        occupied[quotient] = True
        remainder = (first & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(n, 8)[:, : -(-rest // 8)]
        more = self.counts > 1
        top = int(self.keys[0, 0]) >> 64 - skipped if skipped else 0
        head = np.array([n, width, skipped, bits, top], "<i8")
        return b"".join(x.tobytes() for x in (head, np.packbits(occupied), np.packbits(ends), remainder, self.keys[:, 1:].astype("<u8"), np.packbits(more), self.counts[more].astype("<i8")))

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        n, width, skipped, bits, top = np.frombuffer(data, "<i8", 5).tolist()
        at = 40

        def take(size: int, kind: str = "u1") -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, size, at)
            at += found.nbytes
            return found

        rest = 64 - skipped - bits
        occupied = np.flatnonzero(np.unpackbits(take(-(-(1 << bits) // 8)), count=1 << bits))
        ends = np.unpackbits(take(-(-n // 8)), count=n)
        size = -(-rest // 8)
        remainder = np.zeros((n, 8), np.uint8)
        remainder[:, :size] = take(n * size).reshape(n, size)
        quotient = occupied[np.cumsum(ends) - ends].astype(np.uint64)
        keys = np.empty((n, width), np.uint64)
        keys[:, 0] = remainder.view("<u8")[:, 0] | quotient << np.uint64(rest) | np.uint64(top << 64 - skipped if skipped else 0)
        keys[:, 1:] = take(n * (width - 1), "<u8").reshape(n, width - 1)
        counts = np.ones(n, np.int64)
        more = np.unpackbits(take(-(-n // 8)), count=n).astype(bool)
        counts[more] = take(int(more.sum()), "<i8")
        return cls(keys, counts)


_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mixed``."""
    x = (x ^ (x >> np.uint64(32))) * _INVERSE
    x = (x ^ (x >> np.uint64(32))) * _INVERSE
    return x ^ (x >> np.uint64(32))


def language() -> Column:
    return F.coalesce("lang", F.lit("und"))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            rows = [(lang, w, n) for lang, found in counts.items() for w, n in found.items() if w != BREAK]
            counts.clear()
            lang, word, n = zip(*rows) if rows else ((), (), ())
            return pa.record_batch([pa.array(lang, pa.string()), pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts.setdefault(lang, Counter()).update(words(text.as_py()))
            if sum(map(len, counts.values())) > BATCH // 4:
                yield counted()
        yield counted()

    partial = docs.select(language().alias("lang"), whole_text().alias("text")).mapInArrow(run, "lang string, word string, n bigint")
    return partial.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_ids(counted: DataFrame, least: int, ids: Callable[[bytes, int], int] = word_id) -> tuple[DataFrame, int]:
    """(lang, word, n, id) of words that occur ``least`` times, and the seed of their ids.

    The seed is one for which no such word shares its id with any other word.
    """
    seed = 0
    while True:
        own = F.arrow_udf(lambda batch, seed=seed: pa.array(np.array([ids(w.encode(), seed) for w in batch.to_pylist()], np.uint64).astype(np.int64)), "bigint")
        numbered = written(counted.withColumn("id", own("word")))
        shared = numbered.groupBy("id").agg(F.max("n").alias("n"), F.min("word").alias("first"), F.max("word").alias("last"))
        if shared.filter(F.col("n") >= least).filter("first < last").isEmpty():
            return numbered.filter(F.col("n") >= least), seed
        seed += 1


def slots(phrases: np.ndarray, lang: int, bits: int) -> np.ndarray:
    """The place of each phrase of a language in a table of so many bits, a power of two."""
    found = np.full(len(phrases), lang, np.uint64)
    for k in range(phrases.shape[1]):
        found = mixed(found + phrases[:, k])
    return (found & np.uint64(bits - 1)).astype(np.int64)


def language_number(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


def bit_table(frequent: DataFrame) -> np.ndarray:
    """A table with a bit for each phrase of ``frequent`` (lang, ids), one byte for eight bits."""
    bits = min(MOST_BITS, max(1 << 16, 1 << (BITS_EACH * frequent.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch["lang"], lang))["ids"]
                rows = own.flatten().to_numpy().astype(np.uint64).reshape(len(own), -1)
                at = np.unique(slots(rows, language_number(lang), bits))
                yield pa.record_batch({"part": at // (8 * PIECE), "slot": at % (8 * PIECE)})

    def piece(part: tuple, rows: pa.Table) -> pa.Table:
        marked = np.zeros(min(bits, 8 * PIECE), bool)
        marked[rows["slot"].to_numpy()] = True
        return pa.table({"part": pa.array([part[0].as_py()]), "bits": pa.array([np.packbits(marked).tobytes()])})

    pieces = frequent.select("lang", "ids").mapInArrow(place, "part bigint, slot bigint").distinct().groupBy("part").applyInArrow(piece, "part bigint, bits binary")
    table = np.zeros(bits // 8, np.uint8)
    for row in pieces.collect():  # at most MOST_BITS in all
        table[row["part"] * PIECE :][: len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return table


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], frequent: DataFrame, seed: int, n_words: int, least: int) -> DataFrame:
    """(lang, ids, n) of phrases of these sizes that occur ``least`` times.

    Only phrases whose every part, one word shorter than the least size, is in
    ``frequent`` (lang, ids) are looked at.
    """
    part = min(sizes) - 1
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(frequent))
    skipped = max(6, (n_words // GROUP).bit_length())  # first bits, by which filters are split

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known, waiting = shared.value, WordIds(seed), {}

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate(waiting.pop(lang))
            n = len(ids) - part + 1
            if n < 1:
                return
            runs = np.lib.stride_tricks.sliding_window_view(ids, part)
            at = slots(runs, language_number(lang), 8 * len(table))
            good = (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool) & (runs != 0).all(axis=1)
            for size in sizes:
                starts = np.flatnonzero(reduce(np.logical_and, [good[k : max(0, n - (size - part)) + k] for k in range(size - part + 1)]))
                if len(starts):
                    keys = CountingQuotientFilter.permuted(ids[starts[:, None] + np.arange(size)])
                    whole = CountingQuotientFilter.count(keys, np.ones(len(keys), np.int64))
                    group = (whole.keys[:, 0] >> np.uint64(64 - skipped)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
                    parts = [CountingQuotientFilter(whole.keys[a:b], whole.counts[a:b]).to_bytes(skipped) for a, b in zip(cuts, [*cuts[1:], len(group)])]
                    yield pa.record_batch([pa.array([lang] * len(cuts)), pa.array([size] * len(cuts), pa.int32()), pa.array(group[cuts]), pa.array(parts, pa.binary())], ["lang", "size", "range", "filter"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = words(text.as_py())
                waiting.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, [*found, BREAK]), np.uint64, len(found) + 1))
            if len(known) > BATCH // 4:
                known = WordIds(seed)
            if sum(len(ids) for texts in waiting.values() for ids in texts) > BATCH:
                for lang in [*waiting]:
                    yield from counted(lang)
        for lang in [*waiting]:
            yield from counted(lang)

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        whole = CountingQuotientFilter.merged([CountingQuotientFilter.from_bytes(f.as_py()) for f in rows["filter"]])
        kept = whole.counts >= least
        phrases = CountingQuotientFilter.restored(whole.keys[kept]).astype(np.int64)
        ends = pa.array(np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1])
        return pa.table({"lang": pa.array([key[0].as_py()] * len(phrases), pa.string()), "ids": pa.ListArray.from_arrays(ends, pa.array(phrases.ravel())), "n": whole.counts[kept]})

    filters = docs.select(language().alias("lang"), whole_text().alias("text")).mapInArrow(fill, "lang string, size int, range bigint, filter binary")
    return filters.groupBy("lang", "size", "range").applyInArrow(merge, "lang string, ids array<bigint>, n bigint")


def rank_phrases(counted: DataFrame, totals: DataFrame, names: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language.

    ``counted`` (lang, ids, n) holds all frequent words and phrases,
    ``totals`` (lang, total) the words of each language, ``names`` (lang, id, word) the frequent words.
    """
    size = F.size("ids")
    phrases = counted.filter(size > 1)
    # A phrase that only ever occurs within a longer one says nothing of its own. If such a longer one exists, one is just a word longer.
    ends = F.array(F.slice("ids", F.lit(1), size - 1), F.slice("ids", F.lit(2), size - 1))
    within = phrases.filter(size > 2).select("lang", F.explode(ends).alias("ids"), "n").distinct()
    alone = phrases.join(within, ["lang", "ids", "n"], "left_anti")
    cuts = alone.select("lang", "ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("ids", F.lit(1), F.col("k")), "rest": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("ids").alias(part), F.col("n").alias(name)), ["lang", part])
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    cuts = cuts.join(F.broadcast(totals), "lang").withColumns({"above": whole("a") * 1000 * whole("total"), "below": whole("l") * whole("r")}).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "ids", "a").agg(F.min(F.struct("score", "k", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "ids", "a", "cut.*")
    spelled = scored.select("lang", "ids", F.posexplode("ids").alias("place", "id")).join(names, ["lang", "id"]).groupBy("lang", "ids").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # first the best of each part of a language, then of the whole
    dealt = scored.join(spelled, ["lang", "ids"]).withColumn("deal", F.pmod(F.xxhash64("ids"), F.lit(256)))
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def find_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The best phrases of each language of ``docs`` (text, lang) that occur ``least`` times."""
    counted = written(count_words(docs))
    totals = written(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    names, seed = with_ids(counted, least)
    n_words = totals.agg(F.sum("total")).first()[0] or 0
    single = names.select("lang", F.array("id").alias("ids"), "n")
    pairs = written(count_phrases(docs, (2,), single, seed, n_words, least))
    longer = written(count_phrases(docs, tuple(range(3, LONGEST + 1)), pairs, seed, n_words, least))
    return rank_phrases(single.union(pairs).union(longer), totals, names, top)


def find_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return find_phrases(documents(spark, tables_dir))
