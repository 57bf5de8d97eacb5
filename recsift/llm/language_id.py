"""Language identification by a small convolutional network over bytes.

The network slides filters of 2, 3 and 4 bytes over fixed windows of a text's
UTF-8 bytes, keeps each filter's largest value in the window and turns these
into a probability per language. A text's prediction is that of all its
windows together, so long and mixed texts count as a whole. The network is
trained in NumPy on a bounded sample of labelled texts; only its few weights
travel to the executors.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, sampled

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
#: Windows computed at once, few enough for a processor's cache.
AT_ONCE = 64
#: Labelled texts that the network is trained on, at most.
TRAINING_TEXTS = 3000
UNKNOWN = "und"


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # of each width: (place in the filter, byte, filter)
    out: np.ndarray
    bias: np.ndarray


def windows(text: bytes) -> np.ndarray:
    """The text's bytes in rows of one window each, the last filled up with zeros."""
    data = np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8)
    return data.reshape(-1, WINDOW)


def responses(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Each filter's value at each place of each window: (window, place, filter)."""
    places = rows.shape[1] - len(filters) + 1
    return sum(table[rows[:, k : k + places]] for k, table in enumerate(filters))


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 3) -> Network:
    """Fit the network by gradient descent on windows spread over the texts."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for text, language in zip(texts, languages):
        own = windows(text.encode())
        for k in rng.integers(0, len(own), min(2, len(own))):
            rows.append(own[k])
            labels.append(names.index(language))
    if not rows:
        return Network(names, [np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS], np.zeros((len(WIDTHS) * FILTERS, len(names))), np.zeros(len(names)))
    rows, labels = np.array(rows), np.array(labels)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    out, bias = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        rate = 0.3 * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            batch = rows[chosen]
            values = [responses(batch, f) for f in filters]
            at = [v.argmax(axis=1) for v in values]
            pooled = np.concatenate([v.max(axis=1) for v in values], axis=1)
            active = np.maximum(pooled, 0)
            wrong = softmax(active @ out + bias)
            wrong[np.arange(len(chosen)), labels[chosen]] -= 1
            back = (wrong @ out.T) * (pooled > 0)
            out -= rate * active.T @ wrong / len(chosen)
            bias -= rate * wrong.mean(axis=0)
            for k, f in enumerate(filters):
                step = rate * back[:, k * FILTERS : (k + 1) * FILTERS] * len(f) / 8
                for j in range(len(f)):  # only the place of the largest value learns
                    np.subtract.at(f[j], (batch[np.arange(len(batch))[:, None], at[k] + j], np.arange(FILTERS)[None, :]), step)
    return Network(names, filters, out, bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def largest(values: np.ndarray) -> np.ndarray:
    """The largest value over the places, found by folding them in half again and again."""
    n = values.shape[1]
    while n > 1:
        half = n // 2
        np.maximum(values[:, :half], values[:, n - half : n], out=values[:, :half])
        n -= half
    return values[:, 0]


def predict(texts: list[str], network: Network, pairs: list[list[np.ndarray]]) -> list[tuple[str, float]]:
    """Language and probability of each text, from all of its windows."""
    found = [(UNKNOWN, 0.0)] * len(texts)
    lettered = [k for k, t in enumerate(texts) if regex.search(r"\p{L}", t)]
    if not lettered or not network.languages:
        return found
    rows = [windows(texts[k].encode()) for k in lettered]
    starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
    rows = np.concatenate(rows)
    logs = np.zeros((len(rows), len(network.languages)))
    for first in range(0, len(rows), AT_ONCE):
        part = rows[first : first + AT_ONCE]
        double = part[:, :-1].astype(np.uint16) << 8 | part[:, 1:]
        pooled = []
        for width, tables in zip(WIDTHS, pairs):
            places = WINDOW - width + 1
            value = tables[0].take(double[:, :places], axis=0)
            if width == 3:
                value += tables[1].take(part[:, 2:], axis=0)
            elif width == 4:
                value += tables[1].take(double[:, 2 : 2 + places], axis=0)
            pooled.append(largest(value))
        logs[first : first + AT_ONCE] = np.log(softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ network.out + network.bias) + 1e-9)
    scores = softmax(np.add.reduceat(logs, starts))
    for k, score in zip(lettered, scores):
        found[k] = (network.languages[int(score.argmax())], float(score.max()))
    return found


def pair_tables(network: Network) -> list[list[np.ndarray]]:
    """The filters as tables over two bytes at once, which halves the look-ups."""
    both = lambda f: (f[0][:, None] + f[1][None, :]).reshape(65536, -1)
    return [[both(f[:2])] + ([f[2]] if len(f) == 3 else [both(f[2:])] if len(f) == 4 else []) for f in network.filters]


def language(text: Column, network: Network) -> Column:
    """(lang_pred, score) of a text."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = pair_tables(network)
        for batch in batches:
            found = [x for k in range(0, len(batch), 256) for x in predict([t or "" for t in batch[k : k + 256].to_pylist()], network, pairs)]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(run, "lang_pred string, score double")(text)


def fit(labelled: DataFrame) -> Network:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang)."""
    chosen = F.broadcast(sampled(labelled.filter("lang is not null and text is not null").select("doc_id"), TRAINING_TEXTS))
    rows = labelled.filter("lang is not null and text is not null").join(chosen, "doc_id").select("doc_id", "text", "lang").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    network = fit(docs.filter("not held_out"))
    return docs.select("doc_id", "held_out", language(F.col("text"), network).alias("found")).select("doc_id", "held_out", "found.*")
