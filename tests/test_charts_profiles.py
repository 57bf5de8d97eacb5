import math

import pytest

from recsift.operators import charts


def test_group_metric_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), (None, 5.0), ("c", -2.0)], "k string, v double")
    s = [(r.label, r.value) for r in charts.group_metric(df, "k", "sum", "v").collect()]
    assert s == [("a", 1.0), ("b", 0.0), ("c", -2.0)]
    m = [(r.label, r.value) for r in charts.group_metric(df, "k", "mean", "v").collect()]
    assert m == [("a", 1.0), ("c", -2.0), ("b", None)]
    with pytest.raises(ValueError):
        charts.group_metric(df, "k", "count", limit=-1)


def test_histogram_example_and_empty(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0.4, 0.5, 5, 9.9, 10]], "v double")
    h = {r.bin: r["count"] for r in charts.histogram(df, "v", 20).collect()}
    assert len(h) == 20 and h[0] == 2 and h[1] == 1 and h[10] == 1 and h[19] == 2 and sum(h.values()) == 6
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    hc = charts.histogram(const, "v", 20).collect()
    assert sum(r["count"] for r in hc) == 2 and [r for r in hc if r.bin == 0][0]["count"] == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert charts.histogram(empty, "v", 20).count() == 0


def test_density_curve_example(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 10.0]], "v double")
    rows = {r.point_no: r for r in charts.density_curve(df, "v", 200, 30).collect()}
    assert len(rows) == 200
    assert rows[0].x == pytest.approx(1.0) and rows[199].x == pytest.approx(10.0)
    assert rows[0].density == pytest.approx(0.098709, abs=1e-6)
    assert rows[199].density == pytest.approx(0.034195, abs=1e-6)
    h = 2.562483
    mid = sum(math.exp(-(((5.5 - v) / h) ** 2) / 2) for v in [1, 2, 3, 4, 10]) / (5 * h * math.sqrt(2 * math.pi))
    assert mid == pytest.approx(0.071156, abs=1e-6)
    const = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert charts.density_curve(const, "v").count() == 0


def test_age_band_summary_empty_bands(spark):
    df = spark.createDataFrame([(25, 10.0), (30, None), (0, 5.0), (201, 1.0)], "age long, billing_amount double")
    rows = charts.age_band_summary(df).collect()
    assert [r.age_group for r in rows] == ["0-20", "21-40", "41-60", "61-80", "81+"]
    assert rows[1].n_stays == 2 and rows[1].billing_sum == 10.0 and rows[1].billing_mean == 10.0
    assert rows[0].n_stays == 0 and rows[0].billing_sum == 0.0 and rows[0].billing_mean is None
