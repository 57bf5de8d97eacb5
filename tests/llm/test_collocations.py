"""Phrases against counting every run of words, on texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from recsift.llm import collocations


def best(docs, least, top):
    """Every language's best phrases, from counts of all runs of words."""
    counts, totals = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        within = {p[k : k + n] for p, a in phrases.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if a >= own[p[k : k + n]]}
        rows = []
        for p in phrases.keys() - within:
            score, k = min((1000 * own[p] * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up_docs():
    random.seed(4)
    word = lambda: random.choice(["of", "The", "é", "new", "york", "city", "a\x1cb", " ", *map(str, range(30))])
    docs = [(" ".join(random.choice([word(), word() + ",", "new york city hall", "in spite of the\t", "x. y"]) for _ in range(40)), random.choice(["en", "de", None])) for _ in range(200)]
    return docs + [(None, "en"), ("", None), (" .,", "fr"), ("one", "es"), ("new york\nnew york", "en"), ("ha " * 3000, "en"), *[("same text here", "de")] * 30]


@pytest.mark.parametrize("batch, bits", [(1 << 21, 1 << 30), (50, 8)])  # the second: many small filters, and a full bit table
def test_phrases_equal_counting_everything(spark, monkeypatch, batch, bits):
    monkeypatch.setattr(collocations, "BATCH", batch)
    monkeypatch.setattr(collocations, "MOST_BITS", bits)
    docs = made_up_docs()
    rows = spark.createDataFrame([(t, lang, 1, 2) for t, lang in docs], "text string, lang string, n int, word int").repartition(3)
    assert sorted(map(tuple, collocations.find_phrases(rows, 25, 40).collect())) == best(docs, 25, 40)
    assert collocations.find_phrases(rows.limit(0)).collect() == []


def test_ids_are_told_apart(spark):
    counted = spark.createDataFrame([("en", "a", 200), ("en", "b", 1), ("de", "a", 150)], "lang string, word string, n bigint")
    ids = lambda word, seed: len(word) if seed < 2 else word[0]  # made to collide at first
    frequent, seed = collocations.with_ids(counted, 100, ids)
    assert seed == 2 and {(r.lang, r.word, r.id) for r in frequent.collect()} == {("en", "a", 97), ("de", "a", 97)}


@pytest.mark.parametrize("width", [1, 2, 5])
def test_filters_lose_nothing(width):
    random_ = np.random.default_rng(1)
    phrases = random_.integers(0, 2**64 - 1, (3000, width), np.uint64)[random_.integers(0, 3000, 9000)]
    filter_ = collocations.CountingQuotientFilter
    keys = filter_.permuted(phrases)
    assert (filter_.restored(keys) == phrases).all()
    wanted = Counter(map(tuple, phrases.tolist()))
    for skipped in (0, 6):
        group = (keys[:, 0] >> np.uint64(64 - skipped) if skipped else np.zeros(len(keys), np.uint64)).astype(int)
        found = Counter()
        for g in np.unique(group):
            halves = [filter_.count(part, np.ones(len(part), np.int64)).to_bytes(skipped) for part in np.array_split(keys[group == g], 2) if len(part)]
            whole = filter_.merged([filter_.from_bytes(h) for h in halves])
            found.update({tuple(p): n for p, n in zip(filter_.restored(whole.keys).tolist(), whole.counts.tolist())})
        assert found == wanted


def test_phrases_with_an_equal_first_number_stay_apart():
    keys = np.array([[7, 1], [7, 2], [7, 1], [5, 9]], np.uint64)
    found = collocations.CountingQuotientFilter.count(keys, np.ones(4, np.int64))
    assert found.keys.tolist() == [[5, 9], [7, 1], [7, 2]] and found.counts.tolist() == [1, 2, 1]
