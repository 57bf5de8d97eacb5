"""Filters of many requests, matched against records at once.

A request's filters are case-insensitive regular expressions (or exact text)
over record columns. A filter on a column that the records lack is skipped.

1. Patterns meet the *distinct* values of their column, never the records. Most
   patterns hold three plain letters in a row, which a matching value must hold
   too. Values are listed by their three-letter pieces, and a pattern is only
   tried on those under its rarest piece.
2. Values that the same patterns match are alike. A record's *cell* says to
   which such class each of its filtered values belongs.
3. Which filter combinations a record passes depends on its cell alone, so
   combinations are decided once per cell. No (combination, record) rows are
   made: counts add up the sizes of cells.

A null value matches nothing. Records that no pattern matches have the cell
``{}`` and pass no combination.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .indexing import materialize

UNFILTERED = "{}"
#: Parts over which values are dealt for patterns without a plain piece.
PARTS = 64


@dataclass(frozen=True)
class RecordFilter:
    """A request column whose value filters a record column.

    ``exact`` compares text for equality; otherwise the value is a
    case-insensitive, unanchored regular expression (Unicode case folding).
    A null or empty request value means no filter; a null cell never matches.
    """

    request_col: str
    record_col: str
    exact: bool = False


def pattern_or_null(c):
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def present(filters: Sequence[RecordFilter], records: DataFrame) -> list[RecordFilter]:
    """The filters whose column the records have."""
    return [f for f in filters if f.record_col in records.columns]


def with_filter_combination(requests: DataFrame, filters: Sequence[RecordFilter]) -> DataFrame:
    """Add ``combo``: a text key of the request's set filters (``{}`` when none)."""
    fields = [pattern_or_null(F.col(f.request_col)).alias(f"f{i}") for i, f in enumerate(filters)]
    combo = F.to_json(F.struct(*fields)) if fields else F.lit(UNFILTERED)
    return requests.withColumn("combo", combo)


def invalid_patterns(spark: SparkSession, patterns: DataFrame, col: str) -> set[str]:
    """The distinct values of ``col`` that do not compile as Java regular expressions.

    Only the distinct patterns of a request batch are checked, on the driver.
    """
    jvm = spark.sparkContext._jvm
    bad = set()
    for row in patterns.select(col).where(F.col(col).isNotNull()).distinct().toLocalIterator():
        try:
            jvm.java.util.regex.Pattern.compile("(?iU)" + row[0])
        except Exception:
            bad.add(row[0])
    return bad


def _folded(text: Column) -> Column:
    """Lower case, with the four other letters that regular expressions take for i, k and s."""
    return F.lower(F.translate(text, "\u0130\u0131\u212a\u017f", "iiks"))


def _pieces(text: Column) -> Column:
    """The distinct runs of three plain characters in a folded text."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substr(text, i, F.lit(3)))
    return F.array_distinct(F.filter(runs, lambda run: run.rlike("^[a-z0-9 ]{3}$")))


def matching_values(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(field, pattern, value)`` for each distinct ``(field, value)`` that a distinct
    ``(field, pattern, exact)`` of the same field matches."""
    part = lambda n: F.concat(F.lit("part "), n.cast("string"))
    pieces = F.concat(_pieces(_folded(F.col("value"))), F.array(part(F.pmod(F.xxhash64("value"), F.lit(PARTS)))))
    listed = values.select("field", "value", F.explode(pieces).alias("piece"))
    sizes = listed.groupBy("field", "piece").agg(F.count(F.lit(1)).alias("n"))

    # One of a pattern's ways must match. Groups, classes, counts and escapes aren't
    # looked into; characters that may repeat or be absent end a piece.
    plain = ~F.col("pattern").rlike(r"[\\()\[\]{}]")
    ways = F.when(plain, F.split(F.regexp_replace("pattern", r"(?s).[*+?]+", "\n"), r"\|")).otherwise(F.array(F.lit("")))
    asked = patterns.select("*", F.posexplode(ways).alias("way", "text")).withColumn("piece", F.explode_outer(_pieces(_folded(F.col("text")))))
    rarest = asked.join(sizes, ["field", "piece"], "left").groupBy("field", "pattern", "exact", "way").agg(F.min_by("piece", F.coalesce("n", F.lit(0))).alias("piece"))
    everywhere = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part)
    tried = rarest.select("field", "pattern", "exact", F.explode(F.when(F.col("piece").isNull(), everywhere).otherwise(F.array("piece"))).alias("piece")).distinct()
    matches = F.expr("if(exact, value = pattern, value rlike concat('(?iU)', pattern))")
    return listed.join(tried, ["field", "piece"]).where(matches).select("field", "pattern", "value").distinct()


@dataclass(frozen=True)
class FilteredCells:
    """Records by cell, and the filter combinations that each cell passes."""

    cells: DataFrame  # key, cell
    passing: DataFrame  # combo, cell, size: the records in the cell

    def counts(self) -> DataFrame:
        """``(combo, n)``: how many records pass each combination, if any do."""
        return self.passing.groupBy("combo").agg(F.sum("size").alias("n"))


def filter_records(records: DataFrame, key: str, requests: DataFrame, filters: Sequence[RecordFilter]) -> FilteredCells:
    """Match the filters of ``requests``, which have their ``combo``, against all records."""
    texts = F.array(*[F.struct(F.lit(i).alias("field"), F.col(f.record_col).cast("string").alias("value")) for i, f in enumerate(filters)])
    asked = F.array(*[F.struct(F.lit(i).alias("field"), pattern_or_null(F.col(f.request_col)).alias("pattern"), F.lit(f.exact).alias("exact")) for i, f in enumerate(filters)])
    asked = requests.where(F.col("combo") != UNFILTERED).select("combo", F.inline(asked)).where("pattern is not null").distinct()
    values = records.select(F.inline(texts)).where("value is not null").distinct()
    found = matching_values(values, asked.select("field", "pattern", "exact").distinct())
    alike = found.groupBy("field", "value").agg(F.sort_array(F.collect_list("pattern")).alias("patterns"))
    alike = materialize(alike.withColumn("class", F.sha2(F.to_json("patterns"), 256)))

    own = [f"_class{i}" for i in range(len(filters))]
    cells = records.select(key, *[F.col(f.record_col).cast("string").alias(f"_value{i}") for i, f in enumerate(filters)])
    for i, name in enumerate(own):
        cells = cells.join(alike.where(F.col("field") == i).select(F.col("value").alias(f"_value{i}"), F.col("class").alias(name)), f"_value{i}", "left")
    cells = cells.select(key, F.to_json(F.struct(*own)).alias("cell"), F.array(*own).alias("classes"))
    kinds = materialize(cells.groupBy("cell", "classes").agg(F.count(F.lit(1)).alias("size")))

    known = alike.select("field", "class", F.explode("patterns").alias("pattern")).distinct()
    held = kinds.select("cell", "size", F.posexplode("classes").alias("field", "class"))
    met = asked.join(known, ["field", "pattern"]).join(held, ["field", "class"]).groupBy("combo", "cell", "size").agg(F.count(F.lit(1)).alias("n"))
    wanted = asked.groupBy("combo").agg(F.count(F.lit(1)).alias("n"))
    return FilteredCells(cells.select(key, "cell"), met.join(wanted, ["combo", "n"]).select("combo", "cell", "size"))
