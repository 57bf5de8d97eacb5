"""Remove passages that occur elsewhere in the corpus.

A byte goes if it lies in a 200-byte string that also starts anywhere else,
in another document or the same one. Writing down every such string would
multiply the corpus by 200. Instead, groups of strings with a common part are
expanded breadth-first, the common part growing until it is the whole string:

* First, strings share an *anchor*: of the 32-byte pieces in a string, the one
  with the least hash. Equal strings have equal anchors, and neighbouring
  strings mostly share one, so a document falls into runs of strings.
* Runs are split into blocks of eight strings that have the same place around
  their anchor. All strings of a block share 193 bytes.
* Blocks are split into single strings.

At each step, stretches whose common part occurs nowhere else hold no repeated
string, and those whose whole content occurs elsewhere hold nothing else. Only
the rest, at the edges of repeated passages, goes on to the next step.

Stretches are counted within each task before counts are shuffled, so a
passage in a third of all documents costs one row per task. Null texts count
as empty. Rows are told apart by doc_id. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Interim, documents, whole_text, with_groups, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of a repeated string, and of the pieces that anchors are chosen from.
LENGTH, PIECE = 200, 32
#: Strings in a block.
BLOCK = 8
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64)
#: Powers of the base and of its inverse, as far as texts needed them so far.
_POWERS: dict[int, np.ndarray] = {}

STRETCH = "struct<core:bigint,content:bigint,place:bigint,first:bigint,last:bigint>"


def powers(base: int, count: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[base][:count]


class Hashes:
    """64-bit hashes of any stretch of a text, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE, len(data)), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.back[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content, anchor's place, first and last start of each run of strings."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 5
    hashes = Hashes(data)
    at = np.arange(len(data) - PIECE + 1)
    pieces = hashes.of(at, at + PIECE)
    # the least hash, the leftmost of equals: the place stands in the low bits
    least, span, reach = (pieces >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64), 1, LENGTH - PIECE + 1
    while span * 2 <= reach:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:count], least[reach - span : reach - span + count])
    first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    last = np.append(first[1:], count) - 1
    place = (least[first] & np.uint64((1 << 28) - 1)).astype(np.int64)
    return pieces[place].astype(np.int64), hashes.of(first, last + LENGTH).astype(np.int64), place, first, last


def _nested(ends: np.ndarray, columns: tuple[np.ndarray, ...]) -> pa.Array:
    values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["core", "content", "place", "first", "last"])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = [runs(_bytes(t)) for t in batch]
        yield _nested(np.cumsum([0] + [len(f[0]) for f in found]), tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(5)))


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, marks in batches:
        yield pa.array([[data[m["first"] : m["last"] + LENGTH] for m in own] for data, own in ((t.as_py().encode(), m.as_py()) for t, m in zip(texts, marks))], pa.list_(pa.binary()))


def splitter(width: int):
    """A function that splits stretches of strings into blocks of ``width``, lined up by their anchors.

    It takes the bytes of a run, where they start, the anchor's place, and the
    first and last start of the stretch.
    """

    def split(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            start, place, first, last = (n.to_numpy(zero_copy_only=False) for n in numbers)
            contents = texts.to_pylist()
            # where each row's document would start if its bytes stood in the joined ones
            origin = np.cumsum([0] + [len(c) for c in contents])[:-1] - start
            hashes = Hashes(np.frombuffer(b"".join(contents), np.uint8))
            low, high = (place - last) // width, (place - first) // width
            ends = np.concatenate([[0], np.cumsum(high - low + 1)]).astype(np.int64)
            row = np.repeat(np.arange(len(contents)), high - low + 1)
            near = (np.arange(ends[-1]) - ends[row] + low[row]) * width
            far = np.minimum(near + width - 1, LENGTH - PIECE)
            own, place = origin[row], place[row]
            first, last = np.maximum(place - far, first[row]), np.minimum(place - near, last[row])
            core = hashes.of(own + place - near, own + place - far + LENGTH)
            yield _nested(ends, (core.astype(np.int64), hashes.of(own + first, own + last + LENGTH).astype(np.int64), place, first, last))

    return F.arrow_udf(split, f"array<{STRETCH}>")


def _cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, marks in batches:
        rows = []
        for text, own in zip(texts, marks):
            data = _bytes(text)
            edge = np.zeros(len(data) + 1, np.int64)
            if own.is_valid:
                np.add.at(edge, own.values.field("first").to_numpy(), 1)
                np.subtract.at(edge, own.values.field("last").to_numpy() + LENGTH, 1)
            gone = np.cumsum(edge)[:-1] > 0
            rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), "kept_sha256": hashlib.sha256(data[~gone].tobytes()).hexdigest()})
        yield pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def compared(stretches: DataFrame) -> DataFrame:
    """The stretches that are ``repeated`` as a whole, and those ``open`` to the next step.

    A repeated stretch is gone. Where its common part has other surroundings
    too, these are compared with one copy of it.
    """
    step = Interim(stretches.sparkSession)
    cores = step.written(stretches.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.expr("min(content) < max(content)").alias("mixed")).filter("n > 1"))
    common = step.written(with_groups(stretches, cores, ["core"]).drop("n"))
    mixed = common.filter("mixed")
    contents = step.written(mixed.groupBy("core", "content").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("shown")).filter("n > 1"))
    state = with_groups(mixed, contents, ["core", "content"], "left").withColumns({"repeated": F.expr("n is not null"), "open": F.expr("n is null or doc_id = shown")})
    same = common.filter("not mixed").withColumns({"repeated": F.lit(True), "open": F.lit(False)})
    kept = [c for c in state.columns if c not in ("core", "content", "mixed", "n", "shown")]
    state = written(state.select(kept).union(same.select(kept)))
    step.remove()
    return state


def without_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each document (doc_id, text): sizes, removed stretches and a digest of the rest."""
    docs = docs.select("doc_id", whole_text().alias("text"))
    step = Interim(docs.sparkSession)
    found = step.written(docs.select("doc_id", F.explode(F.arrow_udf(_runs, f"array<{STRETCH}>")("text")).alias("r")).select("doc_id", "r.*"))
    whole = compared(found)
    step.remove()

    # The bytes of the runs at edges are taken out once; both later steps read only these.
    edges = whole.filter("open").groupBy("doc_id").agg(F.collect_list(F.struct("place", "first", "last")).alias("marks"))
    cut = F.arrow_udf(_cut, "array<binary>")
    edges = docs.join(edges, "doc_id").select("doc_id", F.explode(F.arrays_zip("marks", cut("text", "marks").alias("bytes"))).alias("e"))
    edges = written(edges.select("doc_id", "e.marks.*", F.col("e.bytes").alias("bytes")).withColumnRenamed("first", "run"))
    blocks = edges.select("doc_id", "run", F.explode(splitter(BLOCK)("bytes", "run", "place", "run", "last")).alias("b"))
    step = Interim(docs.sparkSession)
    blocks = compared(step.written(blocks.select("doc_id", "run", "b.*")))
    step.remove()
    rest = edges.select("doc_id", "run", "bytes").join(blocks.filter("open"), ["doc_id", "run"])
    strings = rest.select("doc_id", F.explode(splitter(1)("bytes", "run", "place", "first", "last")).alias("s")).select("doc_id", "s.*")
    strings = written(strings.select("doc_id", "content", "first", "last"))
    single = with_groups(strings, written(strings.groupBy("content").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")), ["content"])

    gone = [s.select("doc_id", "first", "last") for s in (whole.filter("repeated"), blocks.filter("repeated"), single)]
    gone = gone[0].union(gone[1]).union(gone[2]).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("gone"))
    clean = F.arrow_udf(_cleaned, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return docs.join(gone, "doc_id", "left").select("doc_id", clean("text", "gone").alias("c")).select("doc_id", "c.*")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat anywhere in the corpus."""
    return without_repeats(documents(spark, tables_dir))
