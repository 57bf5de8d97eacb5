"""Ranked search against scoring every document, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from recsift.llm import ranked_search


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best(docs, queries, k=10):
    """Every query's best documents, by scoring them all."""
    counts = [(d, Counter(re.findall(ranked_search.TERM, lower(t)))) for d, t in docs if d is not None or re.findall(ranked_search.TERM, lower(t))]
    counts = [(d, c) for d, c in counts if c]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for query in {q for q, _ in queries}:
        asked = {t for q, text in queries if q == query for t in re.findall(ranked_search.TERM, lower(text))}
        hits = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if t in c)
            if score > 0 and d is not None:
                hits.append((-score, d))
        found += [(query, rank, d, -s) for rank, (s, d) in enumerate(sorted(hits)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("shard, together, per_pass", [(4096, 4096, 10**6), (7, 30, 40)])
def test_hits_equal_scoring_everything(spark, monkeypatch, shard, together, per_pass):
    for name, value in (("SHARD", shard), ("BLOCK", 3), ("TOGETHER", together), ("PASS_TERMS", per_pass)):
        monkeypatch.setattr(ranked_search, name, value)
    random.seed(2)
    word = lambda: f"w{int(random.paretovariate(0.7)) % 300}"
    docs = [(k, " ".join(word() for _ in range(random.randint(1, 80)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, " .,-"), (303, docs[5][1]), (304, docs[5][1]), (305, "É é W1_W2\x7fw3 " + "w9 " * 5000), (306, "KK w1")]
    queries = [(k, " ".join(word() for _ in range(12))) for k in range(20)]
    queries += [(20, None), (21, ""), (22, "unheard"), (23, docs[5][1]), (None, "w1 É"), (None, "w2"), (3, "w250 w7"), (24, "w1 W1 w1")]
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, rank int, item_id int").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, score int")
    found = [tuple(r) for r in ranked_search.search(rows, asked, "item_id").collect()]
    assert sorted(found, key=str) == best(docs, queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), asked, "item_id").collect() == []
    assert ranked_search.search(docs, asked.limit(0), "item_id").collect() == []
