"""Jobs that span the three exports: value parsing, table profiles, chart
series named at run time, request validation and filtered counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..functions.values import parse_number, round_half_even
from ..operators import charts, profile
from ..operators.filters import UNFILTERED, filter_records, present, with_filter_combination
from ..operators.indexing import materialize
from ..operators.prepare import distinct_by_key
from ..operators.requests import EDUCATION_FILTERS, HEALTHCARE_FILTERS, MAX_K
from ..operators.term_vectors import record_words, term_totals
from ..operators.tfidf import choose_terms
from ..sources.tables import read_table
from . import education, financial, healthcare
from .common import saved_folder, validated_requests

NUMERIC_SOURCES = (
    ("billing_amount", "admissions", "admission_id", 2),
    ("funding_million_usd", "policies", "record_id", 2),
    ("impact_score", "policies", "record_id", 3),
    ("index_change_percent", "news_events", "news_id", None),
    ("trading_volume", "news_events", "news_id", None),
)


def parse_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, id, raw, value)`` for every numeric text column."""
    parts = []
    for col, table, key, _ in NUMERIC_SOURCES:
        df = read_table(spark, tables_dir, table)
        if table != "policies":
            df = distinct_by_key(df, key)
        parts.append(df.select(F.lit(col).alias("source"), F.col(key).alias("id"), F.col(col).alias("raw"), parse_number(col).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def round_two_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed values rounded the way the cleaning does: billing and funding
    to 2 places, impact to 3."""
    places = {col: p for col, _, _, p in NUMERIC_SOURCES if p is not None}
    parsed = parse_numeric_text(spark, tables_dir).where(F.col("source").isin(list(places)) & F.col("value").isNotNull())
    rounded = None
    for col, p in places.items():
        expr = round_half_even(F.col("value"), p)
        rounded = F.when(F.col("source") == col, expr) if rounded is None else rounded.when(F.col("source") == col, expr)
    return parsed.select("source", "id", "value", rounded.alias("rounded"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [profile.table_profile(read_table(spark, tables_dir, t), t) for t in ("policies", "admissions", "news_events")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------------ chart series

HEALTHCARE_CHART_TYPES = {
    "condition": "medical_condition", "doctor": "doctor", "hospital": "hospital", "age_group": "age group",
    "gender": "gender", "admission_type": "admission_type", "test_results": "test_results",
}
DEFAULT_VALUE_FIELD = {"healthcare": "billing_amount", "education": "funding_million_usd"}


@dataclass(frozen=True)
class ChartRequest:
    """A chart named at run time: domain, the field to group by (or a
    healthcare chart type), the metric (count, sum, anything else is mean),
    the value field and the number of groups."""

    domain: str
    x_field: str = ""
    chart_type: str = ""
    y_metric: str = "count"
    value_field: str = ""
    limit: int = 10


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The first column whose name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def chart_data(records: DataFrame, req: ChartRequest) -> DataFrame:
    """``(rank, label, value)`` of one run-time chart request; an unresolved
    field gives an empty series."""
    spark = records.sparkSession
    empty = spark.createDataFrame([], charts.CHART_SCHEMA)
    field = req.x_field
    if not field and req.domain == "healthcare":
        field = HEALTHCARE_CHART_TYPES.get(req.chart_type.lower(), "")
    if not field and req.domain == "education":
        field = req.chart_type
    if not field:
        return empty
    metric = (req.y_metric or "count").lower()
    value = None
    if metric != "count":
        value = resolve_column(records, req.value_field) if req.value_field else None
        if value is None:
            default = DEFAULT_VALUE_FIELD.get(req.domain)
            value = resolve_column(records, default) if default else None
        if value is None:
            return empty
    if req.domain == "healthcare" and field.lower().replace("_", " ") == "age group":
        summary = charts.age_band_summary(records, "age", value or "billing_amount")
        col = {"count": "n_stays", "sum": "billing_sum"}.get(metric, "billing_mean")
        return summary.select(F.col("band_order").alias("rank"), F.col("age_group").alias("label"), F.col(col).cast("double").alias("value"))
    label = resolve_column(records, field)
    if label is None:
        return empty
    out = charts.group_metric(records, label, metric, value, req.limit)
    return out.select("rank", "label", F.col("value").cast("double").alias("value"))


DEMO_CHARTS = (
    ChartRequest("healthcare", chart_type="condition"),
    ChartRequest("healthcare", x_field="Hospital", y_metric="sum"),
    ChartRequest("healthcare", chart_type="age_group", y_metric="avg"),
    ChartRequest("healthcare", x_field="doctor", y_metric="mean", value_field="no_such_field"),
    ChartRequest("education", chart_type="sector", y_metric="sum"),
    ChartRequest("education", x_field="STATUS", y_metric="mean", value_field="impact_score", limit=5),
    ChartRequest("financial", x_field="sector"),
    ChartRequest("financial", x_field="sentiment", y_metric="mean", value_field="trading_volume"),
    ChartRequest("financial", x_field="no_such_field"),
)


def chart_series(spark: SparkSession, tables_dir: str, requests: tuple[ChartRequest, ...] = DEMO_CHARTS) -> DataFrame:
    """Run-time chart requests over the cleaned records of each domain:
    ``(chart_no, domain, rank, label, value)``."""
    sources = {
        "healthcare": lambda: healthcare.healthcare_clean_records(spark, tables_dir),
        "education": lambda: education.cleaned_policies(spark, tables_dir),
        "financial": lambda: financial.financial_clean_records(spark, tables_dir),
    }
    loaded = {}
    out = None
    for i, req in enumerate(requests):
        if req.domain not in loaded:
            loaded[req.domain] = sources[req.domain]()
        part = chart_data(loaded[req.domain], req).select(F.lit(i).alias("chart_no"), F.lit(req.domain).alias("domain"), "rank", "label", "value")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ requests

def search_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its k and status; rejected ones are also written
    to a quarantine table with their reason."""
    validated = validated_requests(spark, tables_dir)
    quarantine = saved_folder(spark, tables_dir, "request_quarantine")
    validated.where(F.col("verdict") == "rejected").write.mode("overwrite").parquet(quarantine)
    return validated.select("request_id", "domain", "k", F.col("verdict").alias("status"), "reason")


def _filtered_counts(records: DataFrame, key: str, reqs: DataFrame, filters) -> DataFrame:
    filters = present(filters, records)
    combos_req = with_filter_combination(reqs, filters)
    per_combo = filter_records(records, key, combos_req, filters).counts()
    total = records.agg(F.count(F.lit(1)).alias("n_all"))
    n_all = total.first()["n_all"]
    out = combos_req.select("request_id", "combo").join(per_combo, "combo", "left")
    n = F.when(F.col("combo") == F.lit(UNFILTERED), F.lit(n_all)).otherwise(F.coalesce(F.col("n"), F.lit(0)))
    return out.select("request_id", n.cast("long").alias("n_matching"))


def filtered_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = validated_requests(spark, tables_dir).where(F.col("verdict") == "accepted")
    h = _filtered_counts(
        healthcare.healthcare_clean_records(spark, tables_dir), healthcare.KEY,
        validated.where(F.col("domain") == "healthcare"), HEALTHCARE_FILTERS,
    )
    e = _filtered_counts(
        education.raw_policies(spark, tables_dir), education.KEY,
        validated.where(F.col("domain") == "education"), EDUCATION_FILTERS,
    )
    return h.unionByName(e)


def request_outcome_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests of each domain were accepted, or rejected for which
    reason, and how many hits they get in total.

    A request gets ``k`` hits, or all records that pass its filters when these
    are fewer: hit lists are filled with records of score zero.
    """
    requests = validated_requests(spark, tables_dir).where(F.col("domain").isin(*MAX_K))
    keys = {"financial": ("news_events", "news_id"), "healthcare_kernel": ("admissions", "admission_id"), "education_kernel": ("policy_vectors", "record_id")}
    sizes = reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, table).agg(F.countDistinct(key).alias("n_records")).select(F.lit(domain).alias("domain"), "n_records")
        for domain, (table, key) in keys.items()
    ])
    found = requests.join(filtered_row_count(spark, tables_dir), "request_id", "left").join(sizes, "domain", "left")
    hits = F.when(F.col("verdict") == "accepted", F.least("k", F.coalesce("n_matching", "n_records"))).otherwise(0)
    return found.groupBy("domain", F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum(hits).cast("long").alias("n_hits")
    )


def query_vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of each request's words its domain's index vocabulary knows.

    Low shares show where people search for things the index can't find.
    Repeated words count each time; a request without words has no share.
    """
    stays = materialize(healthcare.healthcare_clean_records(spark, tables_dir).select(healthcare.KEY, "text_for_nlp"))
    vocabularies = {
        "healthcare": choose_terms(term_totals(record_words(stays, healthcare.KEY, "text_for_nlp", unique_keys=True)), stays.count()).terms,
        "education": education.vocabulary_top_terms(spark, tables_dir),
        "financial": financial.financial_index(spark, tables_dir).vocabulary,
        "healthcare_kernel": healthcare.fallback_index(spark, tables_dir).vocabulary,
        "education_kernel": read_table(spark, tables_dir, "kernel_terms"),
    }
    known = reduce(DataFrame.unionByName, [v.select(F.lit(domain).alias("domain"), "term", F.lit(1).alias("known")) for domain, v in vocabularies.items()])
    requests = read_table(spark, tables_dir, "search_requests").where(F.col("domain").isin(*vocabularies))
    words = requests.select("request_id", "domain", F.explode_outer(tokens(F.col("query_text"))).alias("term"))
    counted = words.join(known, ["domain", "term"], "left").groupBy("request_id", "domain").agg(
        F.count("term").alias("n_tokens"), F.count("known").alias("n_known")
    )
    return counted.withColumn("coverage", F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")))
