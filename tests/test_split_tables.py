"""Saved train and test tables stay readable while the job runs again."""

import os

import pytest

from recsift.plans import education, healthcare


@pytest.mark.parametrize("job", [healthcare.healthcare_prepare_split, education.education_prepare_split])
def test_rerun_leaves_earlier_tables_whole(spark, job):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first, again = job(spark, tables), job(spark, tables)
    assert not set(first.inputFiles()) & set(again.inputFiles())
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
