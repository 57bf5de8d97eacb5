"""Encode texts into the ids of a byte-level byte-pair vocabulary, and back.

A text is split by the vocabulary's pattern, and each piece is merged on its
own: again and again the two neighbouring parts whose joined bytes have the
lowest rank become one, the leftmost of equals first. A segment tree over the
piece's byte positions holds at each leaf the rank of the pair that starts
there, and at its root the leftmost of the lowest. A merge changes three
leaves (the pair's own, that of the part it swallows, and that of the live
neighbour before it), each in logarithmic time, so a piece of any length, such
as a run of a million equal letters, is merged in n log n steps.

Pieces repeat, so each task remembers the ids of those it has met, up to a
bound, and merges the new ones of many texts together. Null texts count as empty and have no ids. Strings that look like special
tokens are ordinary text. Rows are encoded on their own: repeated rows get
equal ids, and other columns are untouched. Ids outside the vocabulary decode
to nothing.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import slices
from .common import documents, sha256_hex, whole_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Name of the file of ranks in the tokenizers' folder.
RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A tree's leaf where no pair of the vocabulary starts. Leaves hold rank << PLACE | position.
PLACE = 40
NONE = 1 << 62
#: Characters of the texts encoded together, about, and rows decoded together.
TOGETHER, DECODED = 1 << 19, 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every byte string of a vocabulary file: a line each, in base 64."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class LowestPairs:
    """A segment tree over positions: the least of all leaves is at the root."""

    def __init__(self, leaves: list[int]) -> None:
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        tree = [NONE] * self.size + leaves + [NONE] * (self.size - len(leaves))
        for node in range(self.size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        self.tree = tree

    def update(self, position: int, value: int) -> None:
        tree, node = self.tree, self.size + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other
            if tree[node] == value:
                return
            tree[node] = value


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of live positions only

    def pair(at: int) -> int:
        """The leaf of the pair that starts at a live position."""
        middle = after[at]
        rank = ranks.get(piece[at : after[middle]]) if middle < n else None
        return NONE if rank is None else rank << PLACE | at

    pairs = LowestPairs([pair(at) for at in range(n)])
    while (lowest := pairs.tree[1]) < NONE:
        at = lowest & (1 << PLACE) - 1
        gone = after[at]
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        pairs.update(gone, NONE)
        pairs.update(at, pair(at))
        if before[at] >= 0:
            pairs.update(before[at], pair(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Merger:
    """Merges many short pieces at once, each with a segment tree of its own."""

    #: Longer pieces are merged one by one. Trees are built for this many leaves at a time.
    LONG, LEAVES = 64, 1 << 17

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # every way to put a token together from two others
        pairs = np.fromiter(((ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks), "i8,i8")
        pairs.sort(order="f0")
        self.keys, self.merged = np.append(pairs["f0"], NONE), np.append(pairs["f1"], NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as 32-bit integers."""
        found: list[bytes] = [b""] * len(pieces)
        sizes: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                found[k] = whole.to_bytes(4, "little")
            elif len(piece) > self.LONG:
                found[k] = np.array(merge(piece, self.ranks), "<i4").tobytes()
            else:
                sizes.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
        for size, members in sizes.items():
            for start in range(0, len(members), self.LEAVES // size):
                block = members[start : start + self.LEAVES // size]
                ids, counts = self._block([pieces[k] for k in block], size)
                flat, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
                for k, begin, end in zip(block, [0, *ends], ends):
                    found[k] = flat[begin:end]
        return found

    def _block(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of pieces of at most ``size`` bytes, and how many each piece has.

        Row by row, ``part`` holds the id of the part that starts at a
        position, ``after`` and ``before`` its live neighbours. The last
        column stands for what lies outside the piece.
        """
        lengths, places = np.array([len(p) for p in pieces]), np.arange(size + 1)
        part = np.full((len(pieces), size + 1), -1)
        inside = places < lengths[:, None]
        part[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(places + 1 < lengths[:, None], places + 1, size)
        before = np.where((places > 0) & inside, places - 1, size)

        def pair(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            """The leaves of the pairs that start at these positions."""
            key = part[row, at] << 32 | part[row, after[row, at]]
            rule = np.searchsorted(self.keys[:-1], key)
            return np.where(self.keys[rule] == key, self.merged[rule] << PLACE | at, NONE)

        rows = np.arange(len(pieces))
        tree = np.full((len(pieces), 2 * size), NONE)
        tree[:, size:] = pair(np.repeat(rows, size), np.tile(places[:-1], len(pieces))).reshape(-1, size)
        for level in (1 << k for k in reversed(range(size.bit_length() - 1))):
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        while len(rows := rows[tree[rows, 1] < NONE]):
            at = tree[rows, 1] & (1 << PLACE) - 1
            part[rows, at] = tree[rows, 1] >> PLACE
            gone = after[rows, at]
            after[rows, at] = follows = after[rows, gone]
            before[rows, follows] = at
            part[rows, gone] = -1
            row, changed = np.tile(rows, 3), np.concatenate([gone, at, before[rows, at]])
            row, changed = row[changed < size], changed[changed < size]
            tree[row, size + changed] = pair(row, changed)
            node = size + changed
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        live = part[:, :-1] >= 0
        return part[:, :-1][live], live.sum(axis=1)


class Encoder:
    """Splits texts into pieces and looks these up; one per task."""

    #: Pieces remembered at most, so that a task's memory stays bounded.
    REMEMBERED = 200_000

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merger, self.split, self.known = Merger(ranks), regex.compile(PATTERN).findall, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        new = [p for p in set().union(*split) if p not in self.known]
        self.known.update(zip(new, self.merger.encode([p.encode() for p in new])))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


def encode(text: Column, spark: SparkSession, path: str) -> Column:
    """A text's ids under the ranks of the file ``path``: an array of integers."""
    shared = spark.sparkContext.broadcast(read_ranks(path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in slices((t.as_py() or "" for t in batch), TOGETHER):
                found = encoder.encode(part)
                ends = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, spark: SparkSession, path: str) -> Column:
    """The bytes that an array of ids stands for."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    shared = spark.sparkContext.broadcast([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([*shared.value, b""], pa.binary())
        for rows in (batch.slice(k, DECODED) for batch in batches for k in range(0, len(batch), DECODED)):
            flat = np.append(rows.flatten().fill_null(-1).to_numpy(), np.int32(-1))  # never empty
            parts = tokens.take(pa.array(np.where((flat >= 0) & (flat < len(tokens)), flat, np.int32(len(tokens) - 1))))
            # the parts lie one after the other already: only the ends of rows are needed
            lengths = rows.value_lengths().fill_null(0).to_numpy()
            ends = np.frombuffer(parts.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(lengths)])]
            yield pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.tobytes()), parts.buffers()[2]])

    return F.arrow_udf(run, "binary")(ids)


def encode_document_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of ids, and digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    encoded = documents(spark, tables_dir).select("doc_id", encode(whole_text(), spark, path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256_hex(F.array_join("ids", " ")).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), spark, path), 256).alias("decoded_sha256"),
    )
