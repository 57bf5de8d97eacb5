"""TF-IDF and search checked against a plain-Python version of the same
rules, and against hand-checked values of a five-row corpus."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsift.operators.indexing import build_index

# A made-up five-row corpus for the test.
FIVE = [
    (1, "Rural school funding"),
    (2, "Teacher training: a rural school"),
    (3, "Funding, funding & bonds!"),
    (4, "A + B"),
    (5, "rural SCHOOL funding"),
]


def py_terms(text):
    toks = re.findall(r"\w{2,}", (text or "").lower())
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def py_index(docs, cap):
    counts = {k: Counter(py_terms(t)) for k, t in docs}
    cf, df = Counter(), Counter()
    for c in counts.values():
        cf.update(c)
        df.update(c.keys())
    kept = sorted(cf, key=lambda t: (-cf[t], t))[:cap]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    post = {}
    for k, c in counts.items():
        w = {t: c[t] * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        post[k] = {t: v / norm for t, v in w.items()} if norm else {}
    return idf, post


def py_query(idf, text):
    c = Counter(py_terms(text))
    w = {t: c[t] * idf[t] for t in c if t in idf}
    norm = math.sqrt(sum(v * v for v in w.values()))
    return {t: v / norm for t, v in w.items()} if norm else {}


def spark_index(spark, docs, cap):
    df = spark.createDataFrame(docs, "row_id long, text string")
    return build_index(df, "row_id", "text", max_terms=cap)


def test_matches_plain_python(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    docs.append((10**9, None))  # a null text has no terms but counts in n
    idf, post = py_index(docs, 300)
    idx = spark_index(spark, docs, 300)
    got_idf = {r.term: r.idf for r in idx.vocabulary.collect()}
    assert got_idf.keys() == idf.keys()
    for t, v in idf.items():
        assert got_idf[t] == pytest.approx(v, rel=1e-12)
    got = {}
    for r in idx.postings.collect():
        got.setdefault(r.row_id, {})[r.term] = r.weight
    assert got.keys() == {k for k, p in post.items() if p}
    for k, p in post.items():
        for t, v in p.items():
            assert got[k][t] == pytest.approx(v, rel=1e-9)
    norms = idx.postings.groupBy("row_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(r.n == pytest.approx(1.0, abs=1e-12) for r in norms)


# Made-up stays for the test.
RECORDS = [
    (1, "diabetes insulin", "Diabetes", "Harrowmere Lantern"),
    (2, "asthma inhaler", "Asthma", "Harrowmere Lantern"),
    (3, "diabetes diet", "diabetes", "O'Belmerye General"),
    (4, "cancer care", None, "ÉCOLE Clinic"),
    (5, "nothing here", "Obesity", "Harrowmere Lantern"),
]
