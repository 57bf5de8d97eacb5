"""Whole jobs on the test tables, checked by their laws or against plain
Python versions where no SQL states the result."""

import math
import textwrap

import pytest
from pyspark.sql import functions as F

from recsift.plans import common, education, healthcare, service
from recsift.plans.education import STRATA


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_snippets_follow_textwrap(spark, tables):
    got = education.policy_snippets(spark, tables).join(education.raw_policies(spark, tables), "record_id").collect()
    for r in got:
        assert r.snippet == textwrap.shorten(r.summary or "", 150, placeholder=" [...]")
    hits = healthcare.healthcare_snippet_search(spark, tables)
    docs = healthcare.healthcare_document_text(spark, tables)
    for r in hits.join(docs, "admission_id").limit(200).collect():
        assert r.snippet == textwrap.shorten(r.text_for_nlp, 250, placeholder="...")


def test_education_snippet_search(spark, tables):
    out = education.education_snippet_search(spark, tables)
    hits = education.education_search_batch(spark, tables)
    assert out.count() == hits.count()
    raw = {r.record_id: r for r in education.raw_policies(spark, tables).collect()}
    for r in out.collect():
        assert r.summary_snippet == textwrap.shorten(raw[r.record_id].summary or "", 150, placeholder=" [...]")
        assert r.goals_snippet == textwrap.shorten(raw[r.record_id].goals or "", 150, placeholder=" [...]")


def test_healthcare_split_is_exact_and_repeatable(spark, tables):
    a = {r.admission_id: r.split for r in healthcare.healthcare_prepare_split(spark, tables).collect()}
    n = healthcare.distinct_stays(spark, tables).count()
    assert len(a) == n
    assert sum(s == "test" for s in a.values()) == math.ceil(n / 5)
    b = {r.admission_id: r.split for r in healthcare.healthcare_prepare_split(spark, tables).collect()}
    assert a == b


def test_stratified_split_laws(spark, tables):
    out = education.stratified_split_sector_status(spark, tables).collect()
    sizes, tests = {}, {}
    for r in out:
        k = (r.sector, r.status)
        sizes[k] = sizes.get(k, 0) + 1
        tests[k] = tests.get(k, 0) + (r.split == "test")
    valid = {k: v for k, v in sizes.items() if v >= 2}
    m = sum(valid.values())
    total = math.ceil(m / 5)
    assert sum(tests[k] for k in valid) == total
    for k, v in valid.items():
        assert math.floor(total * v / m) <= tests[k] <= math.ceil(total * v / m)
    pool = [k for k, v in sizes.items() if v < 2]
    assert sum(tests[k] for k in pool) == math.ceil(len(pool) / 5)


def test_csv_round_trip_is_exact(spark, tables):
    rows = education.csv_export_reimport(spark, tables).collect()
    train = [r for r in education.education_prepare_split(spark, tables).collect() if r.split == "train"]
    assert len(rows) == len(train)
    assert all(r.same for r in rows)


def test_healthcare_index_weights_follow_saved_vocabulary(spark, tables):
    healthcare.healthcare_index_build(spark, tables)
    idx = healthcare.healthcare_index(spark, tables)
    meta = idx.meta.first()
    train, _ = healthcare.prepare_split_tables(spark, tables, common.saved_folder(spark, tables, "healthcare_split"))
    assert meta.fit_rows == train.count() and meta.max_terms == 5000
    outside = idx.postings.join(idx.vocabulary, "term", "left_anti").count()
    assert outside == 0
    norms = idx.postings.groupBy("admission_id").agg(F.sum(F.col("weight") ** 2).alias("n"))
    assert norms.where(F.abs(F.col("n") - 1) > 1e-9).count() == 0
    src = healthcare.records_source_fallback(spark, tables)
    assert {r.source for r in src.select("source").distinct().collect()} == {"index"}


def test_validation_quarantines_rejected(spark, tables):
    v = service.search_request_validation(spark, tables).collect()
    rejected = {r.request_id for r in v if r.status == "rejected"}
    quarantine = spark.read.parquet(common.saved_folder(spark, tables, "request_quarantine"))
    assert {r.request_id for r in quarantine.collect()} == rejected
    assert all((r.reason is None) == (r.status == "accepted") for r in v)


def test_pca_laws(spark, data_root):
    rows = healthcare.document_pca_2d(spark, f"{data_root}/sf0.001").collect()
    n = len(rows)
    m1 = sum(r.pc1 for r in rows) / n
    m2 = sum(r.pc2 for r in rows) / n
    v1 = sum((r.pc1 - m1) ** 2 for r in rows)
    v2 = sum((r.pc2 - m2) ** 2 for r in rows)
    cov = sum((r.pc1 - m1) * (r.pc2 - m2) for r in rows)
    assert abs(m1) < 1e-9 and abs(m2) < 1e-9 and v1 >= v2 and abs(cov) < 1e-8


def test_chart_series_resolves_fields(spark, tables):
    rows = service.chart_series(spark, tables).collect()
    by = {}
    for r in rows:
        by.setdefault(r.chart_no, []).append(r)
    assert [r.label for r in by[2]] == ["0-20", "21-40", "41-60", "61-80", "81+"]
    assert 8 not in by
    assert len(by[5]) <= 5
    top = {r.label: r.value for r in healthcare.top_groups_by_sum(spark, tables).collect()}
    assert {r.label: r.value for r in by[1]} == top
