"""Fingerprints, edited texts and likeness against a plain version, on texts made up for this test."""

import hashlib
import random

import pytest

from recsift.llm import fingerprints


@pytest.mark.parametrize("together", [1000, 3])
def test_pairs_follow_falling_ids_around(spark, monkeypatch, together):
    monkeypatch.setattr(fingerprints, "TOGETHER", together)
    random.seed(1)
    ids = random.sample(range(-50, 10**12), 100)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string").repartition(3)
    falling = sorted(ids, reverse=True)
    found = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert found == {a: f"t{b}" for a, b in zip(falling, [*falling[1:], falling[0]])}
    assert fingerprints.with_next(docs.limit(0), ["text"]).collect() == []


def test_plans_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "TOGETHER", 1)
    sizes = []
    for n in (50, 5000):
        docs = spark.range(n).selectExpr("id doc_id", "string(id) text")
        plan = fingerprints.with_next(docs, ["text"])._jdf.queryExecution().optimizedPlan()
        sizes.append(plan.treeString().count("CASE WHEN"))
    assert sizes[0] == sizes[1]


def test_document_columns(spark, scratch):
    random.seed(6)
    texts = [None, "", "é🙂x", "a b", "a b", "A B", *[" ".join(f"w{int(random.paretovariate(0.6)) % 200}" for _ in range(random.randint(1, 60))) for _ in range(80)]]
    spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, scratch).collect()}
    prints = {}
    for k, text in enumerate(texts):
        own, following = text or "", texts[k - 1] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        prints.setdefault(own, set()).add(rows[k].fingerprint)
        prints.setdefault(edited, set()).add(rows[k].edited_fingerprint)
        alike = lambda a, b: sum(x == y for x, y in zip(a.split("-"), b.split("-"))) / fingerprints.LEXICONS
        assert rows[k].near_edited == alike(rows[k].fingerprint, rows[k].edited_fingerprint)
        assert rows[k].near_next == alike(rows[k].fingerprint, rows[(k - 1) % len(texts)].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
