"""Encode texts into the ids of a public byte-pair vocabulary, and back.

Frequent words aren't merged piece by piece. The vocabulary's whole words are
compiled into a minimal acyclic automaton, in which words share their endings
as well as their beginnings. Every edge says how many words it passes over;
their sum along a word's path is the word's number, and the number leads to
its ids. The automaton is a few flat arrays in one file that Spark hands to
every executor and that workers map into memory, so all workers of a machine
share one copy. Words it doesn't hold are merged exactly as the vocabulary's
rules say, in the order of their ranks.

Null texts count as empty and have no ids. Strings of special tokens in a
text become those tokens' ids. Decoding joins the ids' pieces with spaces, as
the tokenizers library does for a vocabulary file that names no decoder.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import sys
import tempfile
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, sha256_hex, whole_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_END = "</w>"
#: Higher than any rank.
NONE = 1 << 62
#: Name of the vocabulary file in the tokenizers' folder.
VOCABULARY = "word_bpe_49k.json"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Merges:
    """Exact byte-pair merging of words, many at a time."""

    #: Longer words are merged one by one with a queue.
    LONG = 100

    def __init__(self, model: dict) -> None:
        ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NONE)
        self.rank, self.merged = (np.append(np.array([v[k] for v in self.ranks.values()], np.int64)[order], NONE) for k in (0, 1))
        self.inner = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.final = np.array([ids[c + WORD_END] for c in byte_symbols()], np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each pair, where it stands among the rules, and whether it is there."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return at, self.keys[at] == key

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``data``: the bytes of all words, ``lengths``: of each. All ids, and how many each word has.

        Each turn merges the best pair of every word: that of the lowest rank,
        the leftmost of equals.
        """
        parts = self.inner[data]
        ends = np.cumsum(lengths)
        parts[ends - 1] = self.final[data[ends - 1]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        long = lengths > self.LONG
        done = [(np.full(len(found), w), np.array(found)) for w in np.flatnonzero(long) for found in [self._one(parts[ends[w] - lengths[w] : ends[w]].tolist())]]
        if done:
            parts, word = parts[~long[word]], word[~long[word]]
        place = np.arange(len(parts)) - np.searchsorted(word, word)

        def order(at: np.ndarray) -> np.ndarray:
            """Rank and place of the pair that begins at each index."""
            follows = np.minimum(at + 1, len(parts) - 1)
            rule, there = self._look_up(parts[at], parts[follows])
            return np.where(there & (word[at] == word[follows]) & (follows > at), self.rank[rule] << 8 | place[at], NONE)

        turn = order(np.arange(len(parts)))
        while len(parts):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(np.append(first, len(parts)))
            best = np.minimum.reduceat(turn, first)
            open_ = np.repeat(best < NONE, size)
            if not open_.all():
                done.append((word[~open_], parts[~open_]))
                best = np.repeat(best, size)[open_]
                parts, word, place, turn = parts[open_], word[open_], place[open_], turn[open_]
            else:
                best = np.repeat(best, size)
            at = np.flatnonzero(turn == best)
            parts[at] = self.merged[self._look_up(parts[at], parts[at + 1])[0]]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            parts, word, place, turn = parts[keep], word[keep], place[keep], turn[keep]
            at = at - np.arange(len(at))  # one part before each of the later ones is gone
            turn[at] = order(at)
            turn[at[at > 0] - 1] = order(at[at > 0] - 1)
        words = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([i for _, i in done]) if done else np.zeros(0, np.int64)
        return ids[np.argsort(words, kind="stable")].astype(np.int32), np.bincount(words, minlength=len(lengths))

    def _one(self, parts: list[int]) -> list[int]:
        """The same for one long word, in n log n steps."""
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (rule := self.ranks.get((parts[a], parts[b]))):
                heapq.heappush(queue, (rule[0], a, rule[1], parts[a], parts[b]))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while queue:
            _, a, merged, left, right = heapq.heappop(queue)
            b = after[a]
            if parts[a] != left or b < 0 or parts[b] != right:
                continue  # one of the two has been merged meanwhile
            parts[a], parts[b] = merged, -1
            after[a] = after[b]
            if after[a] >= 0:
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [x for x in parts if x >= 0]


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of these words, with their ids, as arrays.

    Words are added in order. Once a word leaves the path of the one before,
    the rest of that path can't change any more: each of its states is
    replaced by an equal one if there is one.
    """
    ordered = sorted(words)
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (is a word's end, ((byte, state), ...))
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            path[-1][1][-1] = (path[-1][1][-1][0], known[key])

    last = b""
    for word in ordered:
        common = len(os.path.commonprefix([word, last]))
        close(common)
        for byte in word[common:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    count = [0] * len(states)
    target, passed = [], []
    for s, (final, edges) in enumerate(states):  # targets come before their sources
        n = int(final)
        for _, to in edges:
            target.append(to)
            passed.append(n)
            n += count[to]
        count[s] = n
    offsets = np.cumsum([0] + [len(words[w]) for w in ordered])
    edge = [s << 8 | b for s, (_, edges) in enumerate(states) for b, _ in edges]  # in order, as edges are
    return {
        "edge": np.array(edge), "target": np.array(target), "passed": np.array(passed),
        "final": np.array([f for f, _ in states]), "offsets": offsets, "ids": np.array([i for w in ordered for i in words[w]]),
    }


class Lexicon:
    """A compiled lexicon mapped into memory."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            sizes = json.loads(file.readline())
            at = file.tell()
        for name, n in sizes.items():
            setattr(self, name, np.memmap(path, np.int32, "r", at, (n,)))
            at += 4 * n

    @staticmethod
    def write(arrays: dict[str, np.ndarray], path: str) -> None:
        with open(path, "wb") as file:
            header = json.dumps({k: len(v) for k, v in arrays.items()})
            file.write(header.encode() + b" " * (-(len(header) + 1) % 4) + b"\n")
            for v in arrays.values():
                file.write(v.astype(np.int32).tobytes())

    def find(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 if the lexicon doesn't hold it. All words walk at once."""
        starts = np.cumsum(lengths) - lengths
        found = np.full(len(lengths), -1)
        walking = np.arange(len(lengths))
        state, number, depth = np.full(len(lengths), len(self.final) - 1), np.zeros(len(lengths), np.int64), 0
        while len(walking):
            over = lengths[walking] == depth
            ends = over & (self.final[state] > 0)
            found[walking[ends]] = number[ends]
            walking, state, number = walking[~over], state[~over], number[~over]
            key = (state << 8 | data[starts[walking] + depth]).astype(np.int32)
            at = np.minimum(np.searchsorted(self.edge, key), len(self.edge) - 1)
            goes = self.edge[at] == key
            walking, state, number = walking[goes], self.target[at[goes]].astype(np.int64), number[goes] + self.passed[at[goes]]
            depth += 1
        return found


#: Below this code point, composition changes nothing, and letters and digits are as Python knows them.
PLAIN_END = 0x180


def _plain_words() -> re.Pattern:
    kind = lambda k: "".join(c for c in map(chr, range(PLAIN_END)) if unicodedata.category(c)[0] == k)
    space = "".join(c for c in map(chr, range(PLAIN_END)) if re.match(r"[\t-\r \x85\xa0]", c))
    letters, digits = kind("L"), kind("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{re.escape(space + letters + digits)}]+")


class Encoder:
    """Splits texts into words and looks these up; one per task."""

    #: Words remembered at most, so that a task's memory stays bounded.
    REMEMBERED = 400_000

    def __init__(self, settings: str, lexicon: str) -> None:
        from tokenizers import Tokenizer

        model = json.loads(settings)
        self.merges, self.lexicon = Merges(model["model"]), Lexicon(lexicon)
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in model["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.plain, self.beyond = _plain_words(), re.compile(f"[^\0-{chr(PLAIN_END - 1)}]")
        model["model"] |= {"vocab": {}, "merges": []}
        rules = Tokenizer.from_str(json.dumps(model | {"added_tokens": []}))
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.byte = {s: b for b, s in enumerate(byte_symbols())}
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if not self.beyond.search(text):
            return self.plain.findall(text.lower())
        parts = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return [bytes(self.byte[c] for c in part).decode() for part, _ in parts]

    def learn(self, words: set[str]) -> None:
        """Find the ids of words not met before."""
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        new = list(words - self.known.keys())
        raw = [w.encode() for w in new]
        data, lengths = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], np.int64)
        number = self.lexicon.find(data, lengths)
        for k in np.flatnonzero(number >= 0).tolist():
            self.known[new[k]] = self.lexicon.ids[self.lexicon.offsets[number[k]] : self.lexicon.offsets[number[k] + 1]].tobytes()
        unseen = number < 0
        ids, counts = self.merges.encode(data[np.repeat(unseen, lengths)], lengths[unseen])
        flat, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        for k, start, end in zip(np.flatnonzero(unseen).tolist(), [0, *ends], ends):
            self.known[new[k]] = flat[start:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        split = [[(part in self.special, [part] if part in self.special else self.words(part)) for part in (self.cut.split(t) if "<|" in t else [t])] for t in texts]
        self.learn({w for parts in split for special, words in parts if not special for w in words})
        return [b"".join([(self.special if special else self.known)[w] for special, words in parts for w in words]) for parts in split]


def slices(texts: list[str], most: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in runs of about this many characters, at least one text each."""
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > most:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t)
    if run:
        yield run


def share_lexicon(spark: SparkSession, settings: str) -> str:
    """Compile the vocabulary's whole words and give the file to every executor; its name."""
    model = json.loads(settings)["model"]
    merges, byte = Merges(model), {s: b for b, s in enumerate(byte_symbols())}
    words: dict[bytes, list[int]] = {}
    for token in model["vocab"]:
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            words[bytes(byte[c] for c in token.removesuffix(WORD_END))] = []
    ids, counts = merges.encode(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words]))
    for word, own in zip(words, np.split(ids, np.cumsum(counts)[:-1])):
        words[word] = own.tolist()
    name = f"lexicon-{hashlib.sha256(settings.encode()).hexdigest()[:16]}.bin"
    if not any(f.endswith("/" + name) for f in spark.sparkContext.listFiles):
        path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
        Lexicon.write(compile_lexicon(words), path)
        spark.sparkContext.addFile(path)
    return name


def read_settings(tokenizer_dir: str | None = None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, spark: SparkSession, tokenizer_dir: str | None = None) -> Column:
    """A text's ids: an array of integers."""
    settings = read_settings(tokenizer_dir)
    name, shared = share_lexicon(spark, settings), spark.sparkContext.broadcast(settings)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, SparkFiles.get(name))
        for batch in batches:
            found = [ids for run in slices([t or "" for t in batch.to_pylist()]) for ids in encoder.encode(run)]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in found], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, spark: SparkSession, tokenizer_dir: str | None = None) -> Column:
    """The text of an array of ids, special tokens included. Unknown ids are left out."""
    settings = json.loads(read_settings(tokenizer_dir))
    pieces = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    shared = spark.sparkContext.broadcast([pieces.get(i) for i in range(max(pieces) + 1)])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(shared.value, pa.string())
        for batch in batches:
            flat = batch.flatten()
            known = pa.compute.and_(pa.compute.greater_equal(flat, 0), pa.compute.less(flat, len(pieces)))
            parts = pieces.take(pa.compute.if_else(known, flat, None))
            lengths = pa.compute.fill_null(pa.compute.list_value_length(batch), 0)
            ends = np.concatenate([[0], np.cumsum(lengths.to_numpy(zero_copy_only=False))])
            if parts.null_count:
                kept = np.concatenate([[0], np.cumsum(parts.is_valid().to_numpy(zero_copy_only=False))])
                parts, ends = parts.drop_null(), kept[ends]
            yield pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), parts), " ")

    return F.arrow_udf(run, "string")(ids)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of ids, and digests of both."""
    encoded = documents(spark, tables_dir).select("doc_id", encode(whole_text(), spark).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256_hex(F.array_join("ids", " ")).alias("ids_sha256"),
        sha256_hex(decode(F.col("ids"), spark)).alias("decoded_sha256"),
    )
