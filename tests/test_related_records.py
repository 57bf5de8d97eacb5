"""Related records and the education text index against plain versions."""

import math
import re
from collections import defaultdict

import pytest
from recsift.plans import education


@pytest.fixture(scope="module")
def weights(spark, data_root):
    found = defaultdict(dict)
    for r in education.education_kernel_fallback_index(spark, f"{data_root}/sf0.01").collect():
        found[r.record_id][r.term] = r.weight
    return found


def best(query, weights, keys, k):
    scored = ((-round(sum(w * weights[key].get(t, 0.0) for t, w in query.items()), 6), key) for key in keys)
    return [(key, -s + 0.0) for s, key in sorted(scored)[:k]]


def test_related_policies(spark, data_root, weights):
    tables = f"{data_root}/sf0.01"
    raw = {r.record_id: r for r in education.raw_policies(spark, tables).collect()}
    found = defaultdict(list)
    for r in sorted(education.related_policies(spark, tables).collect(), key=lambda r: (r.record_id, r.rank)):
        found[r.record_id].append((r.related_record_id, r.similarity))
        assert all(r[c] == raw[r.related_record_id][c] for c in education.HIT_FIELDS)
    for key in raw:
        wanted = best(weights.get(key, {}), weights, [k for k in raw if k != key], 3)
        assert [s for _, s in found[key]] == pytest.approx([s for _, s in wanted], abs=1.1e-6)
    assert found.keys() == raw.keys()
