"""Filters of many requests against a plain comparison of every record with every request."""

import re

import pytest

from recsift.operators.filters import RecordFilter, filter_records, matching_values, with_filter_combination

# Values and patterns made up for these tests.
VALUES = ["Asthma", "ASTHMA ", "asth", "Diabetes", "Straße", "MASSE", "Dr. Kim", "Dr. Kim", "İzmir", "ızmir", "Izmir", "a", "", "line\nbreak", "a.b*c", "aaa", "Müller & Söhne"]
PATTERNS = ["asthma", "asthma?", "asthm.", "ast+hma", "as(th|x)ma", "diab|izm", "diab|a", "izmir", "kim", "^dr", "ma$", ".*", "stra.e", "a\\.b", "[abc]{3}", "e\nb", "müller", "hne$", "zzz", "dr. k", "masſe"]


def test_matching_values_are_those_of_rlike(spark):
    values = spark.createDataFrame([(f, v) for f in (0, 1) for v in VALUES], "field int, value string").distinct()
    patterns = spark.createDataFrame([(f, p, f == 1) for f in (0, 1) for p in PATTERNS + VALUES[:3]], "field int, pattern string, exact boolean")
    every = values.join(patterns, "field").where("if(exact, value = pattern, value rlike concat('(?iU)', pattern))").select("field", "pattern", "value")
    found = [tuple(r) for r in matching_values(values, patterns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {tuple(r) for r in every.collect()}


@pytest.fixture
def stays(spark):
    conditions, hospitals = ["Asthma", "asthma", "Flu", None, "Cancer"], ["North", "South", None, "Northern"]
    return [(i, conditions[i % 5], hospitals[i % 4], str(2000 + i % 3)) for i in range(200)]


def test_counts_equal_a_plain_comparison(spark, stays):
    filters = (RecordFilter("condition", "condition"), RecordFilter("place", "hospital"), RecordFilter("year", "year", exact=True))
    asked = [(1, "asthma", None, None), (2, "asthma", "north", ""), (3, "a", "^south$", "2001"), (4, None, "", None), (5, "nothing", "north", None), (6, "asthma", "north", None), (7, None, None, "200")]
    requests = with_filter_combination(spark.createDataFrame(asked, "request_id long, condition string, place string, year string"), filters)
    records = spark.createDataFrame(stays, "id long, condition string, hospital string, year string")
    counted = filter_records(records, "id", requests, filters).counts()
    found = {r.request_id: r.n for r in requests.join(counted, "combo", "left").collect()}

    def passes(stay, request):
        near = lambda pattern, value: not pattern or (value is not None and re.search(pattern, value, re.I) is not None)
        return near(request[1], stay[1]) and near(request[2], stay[2]) and (not request[3] or request[3] == stay[3])

    for request in asked:
        expected = sum(passes(stay, request) for stay in stays)
        assert found[request[0]] == (expected or None if any(request[1:]) else None)


def test_no_nested_loops_and_no_records(spark, stays):
    filters = (RecordFilter("condition", "condition"),)
    requests = with_filter_combination(spark.createDataFrame([(1, "flu")], "request_id long, condition string"), filters)
    records = spark.createDataFrame(stays, "id long, condition string, hospital string, year string")
    plan = filter_records(records, "id", requests, filters).counts()._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert filter_records(records.limit(0), "id", requests, filters).counts().count() == 0
