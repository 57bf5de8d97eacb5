"""Physical plans: Python only where intended, filters and column pruning
reach the scan, the vocabulary join is broadcast, and term counting reuses
the de-duplication shuffle."""

import re

from recsift.operators.prepare import clean_admissions
from recsift.operators.tfidf import term_counts, weigh
from recsift.plans import education, healthcare
from recsift.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_charts_run_without_python(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for df in (
        healthcare.healthcare_clean_records(spark, tables),
        healthcare.top_groups_by_sum(spark, tables),
        education.education_clean_records(spark, tables),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_filter_and_columns_pushed_to_scan(spark, data_root):
    p = plan(education.year_filter(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2020)]" in p
    assert "ReadSchema: struct<record_id:bigint,year:string>" in p


def test_term_counting_reuses_key_partitioning(spark, data_root):
    recs = clean_admissions(read_table(spark, f"{data_root}/sf0.01", "admissions"))
    counts = term_counts(recs.select("admission_id", "text_for_nlp"), "admission_id", "text_for_nlp", partitioned_by_key=True)
    vocab = spark.createDataFrame([("patient", 0, 1, 1, 1.0)], "term string, term_id long, cf long, df long, idf double")
    p = plan(weigh(counts, vocab, "admission_id"))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    # One shuffle only: the de-duplication by admission_id.
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
