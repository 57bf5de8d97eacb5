"""Repeated passages against a comparison of all 200-byte strings, on texts made up for this test."""

import hashlib
import random
from collections import Counter

from recsift.llm.repeated_passages import LENGTH, without_repeats


def test_removal_matches_brute_force(spark):
    random.seed(5)
    prose = lambda n: "".join(random.choices("abcdé ", k=n))
    passage, line = prose(400), prose(205)
    texts = [None, "", "short", "a" * 900, prose(700), prose(300) + passage + prose(50), passage[30:330] + prose(500), prose(60) + passage]
    texts += [prose(90) + line + prose(90) for _ in range(5)] + [texts[4], "ab" * 130, prose(199), passage[:199]]
    data = [(t or "").encode() for t in texts]
    held = Counter(d[k : k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    expected = {}
    for number, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - LENGTH + 1):
            if held[d[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[number] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
