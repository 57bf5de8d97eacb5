import re
from collections import Counter

import numpy as np
import pytest
from recsift.operators.wordcloud import collocation_score, word_cloud
from recsift.streaming.sector_counts import latest_counts, run_sector_counts
from recsift.sources.tables import NEWS_EVENTS

STOP = ["the", "and", "of", "a"]


def brute_word_cloud(texts, stops, threshold=30.0, top=200):
    """The word-cloud rules written out in plain Python, per row pairs."""
    import math

    rows = []
    for t in texts:
        ws = re.findall(r"\w[\w']*", t or "")
        ws = [w[:-2] if w.lower().endswith("'s") else w for w in ws]
        rows.append([w for w in ws if not w.isdigit()])
    uni = [w for ws in rows for w in ws if w.lower() not in stops]
    pairs = [a + " " + b for ws in rows for a, b in zip(ws, ws[1:]) if a.lower() not in stops and b.lower() not in stops]

    def fuse(words):
        d = {}
        for w in words:
            d.setdefault(w.lower(), Counter())[w] += 1
        forms = {k: k for k in d}
        for k in list(d):
            if k.endswith("s") and not k.endswith("ss") and k[:-1] in d:
                forms[k] = k[:-1]
        merged = {}
        for k, c in d.items():
            tgt = forms[k]
            for w, n in c.items():
                merged.setdefault(tgt, Counter())[w if tgt == k else w[:-1]] += n
        fused = {k: (sorted(c.items(), key=lambda x: (-x[1], x[0]))[0][0], sum(c.values())) for k, c in merged.items()}
        return fused, forms

    fu, forms = fuse(uni)
    fp, _ = fuse(pairs)
    n = sum(t for _, t in fu.values())

    def ll(k, nn, x):
        return math.log(max(x, 1e-10)) * k + math.log(max(1 - x, 1e-10)) * (nn - k)

    counts = {std: tot for std, tot in fu.values()}
    out = dict(counts)
    for std, c12 in fp.values():
        a, b = std.split(" ")
        w1, c1 = fu[forms[a.lower()]]
        w2, c2 = fu[forms[b.lower()]]
        if n <= c1 or n <= c2:
            score = 0.0
        else:
            p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
            score = -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))
        if score > threshold:
            out[w1] -= c12
            out[w2] -= c12
            out[std] = c12
    items = sorted(((t, c) for t, c in out.items() if c > 0), key=lambda x: (-x[1], x[0]))[:top]
    return [(t, c) for t, c in items]


def test_word_cloud_matches_brute_force(spark):
    # Made-up headlines for the test.
    texts = (["Central Bank raises Interest Rate", "interest rate cut by the central bank", "Bank's shares rally"] * 30
             + ["Shares of Apex fall", "Apex share price", "Markets and banks steady", "2024 outlook 99 bottles"])
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k long, t string")
    got = [(r.term, r["count"]) for r in word_cloud(df, "k", "t", stop_words=STOP).orderBy("rank").collect()]
    assert got == brute_word_cloud(texts, set(STOP))


def test_collocation_score_zero_when_word_is_whole_text(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(collocation_score(F.lit(2.0), F.lit(5.0), F.lit(3.0), F.lit(5.0)).alias("s")).first()
    assert row.s == 0.0


def test_sector_stream_survives_restart(spark, scratch):
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    schema = NEWS_EVENTS

    # Made-up feed items for the test; some are re-deliveries or arrive late.
    def item(i, sector, late=0):
        return (i, "2024-01-01", "h", "e", "1", "2", sector, "Positive", "Low", "c", None, None, base + dt.timedelta(days=late))

    first = [item(1, "Energy"), item(2, "Energy"), item(3, "Retail"), item(2, "Energy")]
    second = [item(3, "Retail", late=5), item(4, None), item(5, "energy"), item(6, "Energy", late=-3)]
    src = f"{scratch}/src"
    spark.createDataFrame(first, schema).write.parquet(f"{src}/part1")
    run_sector_counts(spark, f"{src}/*", schema, f"{scratch}/ckpt", f"{scratch}/out")
    mid = {r.sector: r.items for r in latest_counts(spark, f"{scratch}/out").collect()}
    assert mid == {"Energy": 2, "Retail": 1}
    spark.createDataFrame(second, schema).write.parquet(f"{src}/part2")
    run_sector_counts(spark, f"{src}/*", schema, f"{scratch}/ckpt", f"{scratch}/out")
    run_sector_counts(spark, f"{src}/*", schema, f"{scratch}/ckpt", f"{scratch}/out")
    final = {r.sector: r.items for r in latest_counts(spark, f"{scratch}/out").collect()}
    assert final == {"Energy": 3, "Retail": 1, "energy": 1}
