"""Chart series: grouped counts, sums and means, age bands, histograms and
density curves.

Grouping uses Spark's partial (map-side) aggregation, so a label held by a
large share of the rows costs one partial row per task, not a hot shuffle
partition. Top-N lists use ``orderBy().limit()``, which plans as a per-task
top-N merged in one task. Histograms and density curves need the column's
minimum and maximum (one small aggregate, brought back as two numbers) and
then make one more pass; only the bins leave the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import AGE_BAND_LABELS, age_band

CHART_SCHEMA = "rank int, label string, value double"


def _check_limit(limit: int) -> None:
    if limit is None or int(limit) < 1:
        raise ValueError("limit must be at least 1")


def group_metric(df: DataFrame, label: Column | str, metric: str = "count", value: Column | str | None = None, limit: int = 10) -> DataFrame:
    """Top ``limit`` labels by a metric: ``(rank, label, value)``.

    Null labels are dropped; empty text is a label. ``count`` counts rows;
    ``sum`` sums the non-null values (0 for a label with none); any other
    metric is the mean of non-null values (null when none, sorted last).
    Ties go to the smaller label.
    """
    _check_limit(limit)
    lab = (F.col(label) if isinstance(label, str) else label).cast("string").alias("label")
    base = df.select(lab, *([] if value is None else [(F.col(value) if isinstance(value, str) else value).cast("double").alias("v")]))
    base = base.where(F.col("label").isNotNull())
    m = (metric or "count").lower()
    if m == "count":
        agg = base.groupBy("label").agg(F.count(F.lit(1)).alias("value"))
        order = [F.desc("value"), F.asc("label")]
    elif m == "sum":
        agg = base.groupBy("label").agg(F.coalesce(F.sum("v"), F.lit(0.0)).alias("value"))
        order = [F.desc("value"), F.asc("label")]
    else:
        agg = base.groupBy("label").agg(F.avg("v").alias("value"))
        order = [F.desc_nulls_last("value"), F.asc("label")]
    top = agg.orderBy(*order).limit(int(limit))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "label", "value")


def band_table(spark: SparkSession) -> DataFrame:
    """The five age bands in order: ``(band_order, age_group)``."""
    return spark.createDataFrame(
        [(i + 1, lab) for i, lab in enumerate(AGE_BAND_LABELS)], "band_order int, age_group string"
    )


def age_band_summary(df: DataFrame, age_col: str = "age", value_col: str = "billing_amount") -> DataFrame:
    """Stays, value sum and value mean per age band; empty bands are shown
    with 0, 0 and null. Stays with no band are left out."""
    per_band = (
        df.select(age_band(age_col).alias("age_group"), F.col(value_col).cast("double").alias("v"))
        .where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.avg("v").alias("m"))
    )
    bands = F.broadcast(band_table(df.sparkSession))
    return bands.join(per_band, "age_group", "left").select(
        "band_order", "age_group",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_stays"),
        F.coalesce(F.col("s"), F.lit(0.0)).alias("billing_sum"),
        F.col("m").alias("billing_mean"),
    ).orderBy("band_order")


def _min_max(values: DataFrame, col: str):
    row = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram ``(bin, left_edge, count)`` of the non-null values.

    ``width = (max - min) / bins`` (1 when that is 0); a value falls in
    ``min(floor((v - min) / width), bins - 1)``. Every bin is present, empty
    ones with count 0; no values give no rows.
    """
    spark = values.sparkSession
    schema = "bin int, left_edge double, count bigint"
    vals = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo, hi, n = _min_max(vals, "v")
    if not n:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if width == 0:
        width = 1.0
    counted = vals.select(
        F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counted), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("left_edge"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def density_curve(values: DataFrame, col: str, points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to
    max, with Scott's bandwidth ``stddev * n^(-1/5)``.

    ``scaled`` is the density times ``n * (max - min) / hist_bins``, the
    curve drawn over a ``hist_bins`` histogram. No rows without variance.
    Each task sums its values' kernels into the ``points`` grid cells, so
    only ``points`` partial sums per task are shuffled.
    """
    spark = values.sparkSession
    schema = "point_no int, x double, density double, scaled double"
    vals = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    row = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"), F.stddev_samp("v").alias("sd")).first()
    n, sd = row["n"], row["sd"]
    if not n or sd is None or sd == 0 or math.isnan(sd):
        return spark.createDataFrame([], schema)
    lo, hi = row["lo"], row["hi"]
    h = sd * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (h * math.sqrt(2.0 * math.pi))
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.exp(-F.pow((F.lit(lo) + i * F.lit(step) - F.col("v")) / F.lit(h), 2) / 2.0),
    )
    contrib = vals.select(F.posexplode(grid).alias("point_no", "k"))
    sums = contrib.groupBy("point_no").agg(F.sum("k").alias("s"))
    scale = n * (hi - lo) / hist_bins
    return sums.select(
        F.col("point_no").cast("int").alias("point_no"),
        (F.lit(lo) + F.col("point_no") * F.lit(step)).alias("x"),
        (F.col("s") * F.lit(norm / n)).alias("density"),
        (F.col("s") * F.lit(norm / n * scale)).alias("scaled"),
    )
