"""Toxicity by the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF
vectors. Terms are word beginnings, and every term of the examples counts; one
that occurs more often in toxic examples than chance explains weighs more. So
a rare slur outweighs a page of common words, while a text without any such
word still meets the examples it resembles most.

The examples stand in an inverted index whose postings are cut into blocks of
examples. For each term, a block knows the largest weight in it, so a text's
best possible cosine in a block is known before its postings are read, and
blocks that can't hold one of the nearest are skipped: the result is exact.
Neighbours vote, those nearly equal to the text by far the most, and a
monotone curve fitted on the examples turns votes into probabilities.

Texts without a known term, empty and null ones among them, get the share of
toxic texts among all. Without any labelled text every score is 0.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import documents, sampled

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled examples of each class, at most.
EXAMPLES = 2000
NEIGHBOURS, BLOCK = 15, 64
#: Blocks read before the others' best possible cosines are held against what was found, and texts compared at once.
FIRST, TOGETHER = 4, 128
#: Terms that one in so many examples holds stand in full blocks.
COMMON = 32
#: So many standard errors between the classes' shares of texts with a term can be chance.
CHANCE = 3.0
PREFIXES = (4, 5, 8)
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")


def beginnings(word: str) -> set[str]:
    return {word[:k] for k in PREFIXES}


class TermNumbers(dict):
    """Numbers of a word's known terms, each word looked up once."""

    def __init__(self, number: dict[str, int]) -> None:
        self.number = number

    def __missing__(self, word: str) -> tuple[int, ...]:
        self[word] = found = tuple([self.number[t] for t in beginnings(word) if t in self.number])
        return found


class Index:
    """Postings of all terms of labelled examples, with the largest weight of each common term in each block."""

    def __init__(self, texts: list[str], labels: list[int], weight: tuple[float, float]) -> None:
        """``weight``: how many texts an example of class 0 and of class 1 stands for."""
        words = {w for t in texts for w in _WORD.findall(t.lower())}
        self.number = {t: k for k, t in enumerate(sorted({t for w in words for t in beginnings(w)}))}
        known, n, size = TermNumbers(self.number), len(texts), np.maximum(np.bincount(np.array(labels, np.int64), minlength=2), 1)
        counted = [self.counts(t, known) for t in texts]
        clean, toxic = (np.bincount(np.concatenate([np.zeros(0, np.int64), *[c[0] for c, y in zip(counted, labels) if y == k]]), minlength=len(self.number)) for k in (0, 1))
        share = (clean + toxic) / size.sum()
        error = np.sqrt(np.maximum(share * (1 - share), 1 / size.sum() ** 2) * (1 / size[0] + 1 / size[1]))
        self.weight = np.log(1 + 1 / share) * np.maximum((toxic / size[1] - clean / size[0]) / error / CHANCE, 1) ** 2

        topic = [at[(share[at] * (share[at] < 0.5)).argmax()] if len(at) else -1 for at, _ in counted]
        order = sorted(range(n), key=lambda k: (labels[k], topic[k]))  # like examples share blocks
        self.y = np.array(labels, float)[order]
        self.mass = np.array(weight, float)[self.y.astype(int)]
        self.rest = float(self.mass @ self.y / max(self.mass.sum(), 1e-9))
        vectors = [self.vector(*counted[k]) for k in order]
        at, weights = (np.concatenate([np.zeros(0, kind), *[v[k] for v in vectors]]) for k, kind in enumerate((np.int64, np.float32)))
        places = np.repeat(np.arange(n), [len(v[0]) for v in vectors])

        # Common terms stand in full blocks, the others as lists of postings.
        common = (clean + toxic) * COMMON >= n
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.blocks = np.zeros((-(-n // BLOCK), int(common.sum()), BLOCK), np.float32)
        full = common[at]
        self.blocks[places[full] // BLOCK, self.column[at[full]], places[full] % BLOCK] = weights[full]
        self.largest = self.blocks.max(axis=2)
        by_term = np.flatnonzero(~full)[np.argsort(at[~full], kind="stable")]
        self.places, self.weights = places[by_term].astype(np.int32), weights[by_term]
        self.starts = np.searchsorted(at[by_term], np.arange(len(self.number) + 1))

        votes = [v for k in range(0, n, TOGETHER) for v, _ in self.votes(vectors[k : k + TOGETHER], np.arange(k, min(k + TOGETHER, n)))]
        # A text equal to a toxic example has a vote of about 1, which no example need have without itself.
        self.curve = monotone(np.array(votes + [1.0]), np.append(self.y, 1), np.append(self.mass, weight[1])) if self.y.any() else (np.zeros(1), np.zeros(1))

    def counts(self, text: str | None, known: TermNumbers) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the text's known terms, and how often each occurs."""
        return np.unique(np.array([t for w in _WORD.findall((text or "").lower()) for t in known[w]], np.int64), return_counts=True)

    def vector(self, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of terms, and their weights in a vector of length 1."""
        weights = (1 + np.log(n)) * self.weight[at]
        return at, (weights / max(np.sqrt(weights @ weights), 1e-9)).astype(np.float32)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of each vector's nearest examples, nearest first. ``own``: for each, an example not to count."""
        rows, size = len(vectors), self.blocks.shape[0] * BLOCK
        at, weights = (np.concatenate([v[k] for v in vectors]) for k in (0, 1))
        row = np.repeat(np.arange(rows), [len(v[0]) for v in vectors])
        lengths = self.starts[at + 1] - self.starts[at]
        found = np.arange(lengths.sum()) + np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths)
        cosines = np.bincount(np.repeat(row * size, lengths) + self.places[found], np.repeat(weights, lengths) * self.weights[found], rows * size)
        cosines = cosines.astype(float).reshape(rows, size // BLOCK, BLOCK)
        full = self.column[at] >= 0
        common = np.zeros((rows, self.blocks.shape[1]), np.float32)
        common[row[full], self.column[at[full]]] = weights[full]
        bounds = cosines.max(axis=2) + common @ self.largest.T

        def read(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for block in np.flatnonzero(wanted.any(axis=0)):
                who = np.flatnonzero(wanted[:, block])
                cosines[who, block] += common[who] @ self.blocks[block]
            seen = np.where((done | wanted)[:, :, None], cosines, 0).reshape(rows, -1)
            if own is not None:
                seen[np.arange(rows), own] = 0
            best = np.argpartition(-seen, min(NEIGHBOURS, size) - 1, axis=1)[:, :NEIGHBOURS]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(seen, best, 1), axis=1, kind="stable"), 1)
            return best, np.take_along_axis(seen, best, 1)

        done = np.zeros(bounds.shape, bool)
        first = done.copy()
        np.put_along_axis(first, np.argsort(-bounds, axis=1)[:, :FIRST], True, 1)
        least = read(first)[1][:, -1:]
        done = first
        return read(~done & (bounds > least - 1e-5))

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray | None = None) -> list[tuple[float, float]]:
        """For each vector, its nearest examples' vote, and the largest cosine."""
        who, cosines = self.nearest(vectors, own)
        votes = np.append(self.mass, np.zeros(-len(self.mass) % BLOCK))[who] * cosines / (1.001 - np.minimum(cosines, 1))
        toxic = (votes * np.append(self.y, np.zeros(-len(self.y) % BLOCK))[who]).sum(axis=1)
        return list(zip((toxic / np.maximum(votes.sum(axis=1), 1e-9)).tolist(), cosines[:, 0].tolist()))

    def scores(self, texts: list[str | None]) -> list[tuple[float, float]]:
        """For each text, the probability that it is toxic, and the cosine of its nearest example."""
        known, found = TermNumbers(self.number), [(self.rest, 0.0)] * len(texts)
        for k in range(0, len(texts), TOGETHER):
            vectors = {k + j: self.vector(*self.counts(t, known)) for j, t in enumerate(texts[k : k + TOGETHER])}
            vectors = {j: v for j, v in vectors.items() if len(v[0])}
            for j, (vote, nearest) in zip(vectors, self.votes(list(vectors.values())) if vectors else []):
                found[j] = float(np.interp(vote, *self.curve)), nearest
        return found


def monotone(x: np.ndarray, y: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve nearest to the points: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for k in np.lexsort((-y, x)):  # so that equal x share a pool
        pools.append([x[k] * mass[k], y[k] * mass[k], mass[k]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.zeros(1), np.zeros(1)
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit(docs: DataFrame, labels: DataFrame) -> Index:
    """An index over a bounded sample of ``labels`` (doc_id, toxic) and their texts."""
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = sampled(known.filter("toxic = 0"), EXAMPLES).union(sampled(known.filter("toxic = 1"), EXAMPLES))
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").orderBy("doc_id").collect()
    return Index([r.text or "" for r in rows], [r.toxic for r in rows], tuple(sizes.get(k, 0) / max(1, min(sizes.get(k, 0), EXAMPLES)) for k in (0, 1)))


def toxicity(text: Column, index: Index) -> Column:
    """(score, nearest) of a text: the probability, and the cosine of its nearest example."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = index.scores(batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.float64()) for k in (0, 1)], ["score", "nearest"])

    return F.arrow_udf(run, "score double, nearest double")(text)


def _learnable(labels: DataFrame) -> DataFrame:
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = documents(spark, tables_dir)
    index = fit(docs, _learnable(read_table(spark, tables_dir, "labels")))
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity(F.col("text"), index).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.nearest")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score reaches the threshold."""
    scored = docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), fit(docs, _learnable(labels))).alias("found"))
    return scored.filter(F.col("found.score") < THRESHOLD).select("row.*")
