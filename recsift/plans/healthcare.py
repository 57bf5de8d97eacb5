"""Healthcare jobs over the hospital admissions export.

Cleaning, charts and profiles of stays; the seeded 80/20 preparation split;
the TF-IDF index (fitted on the train split, applied to every stay) and its
raw-field fallback; filtered search, snippets, kernel-page search and PCA.
Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_test_result, regex_contains, shorten, strip_trailing_commas, title_case
from ..functions.values import age_band, floor_days_between, parse_iso_timestamp
from ..operators import charts, profile
from ..operators.indexing import build_index, materialize
from ..operators.interim import temporary
from ..operators.kernel import kernel_search_postings
from ..operators.prepare import clean_admissions, distinct_by_key, healthcare_fallback_text
from ..operators.requests import HEALTHCARE_FILTERS, MAX_K, accepted
from ..operators.search import attach_fields, top_k_search
from ..operators.splits import exact_split
from ..operators.term_vectors import record_words, term_totals
from ..operators.tfidf import smoothed_idf
from ..sources.fallback import first_usable
from ..sources.index_store import latest_version, load_index_at
from ..sources.tables import read_table, write_table
from .common import load_or_build, save_and_reload, saved_folder, validated_requests

KEY = "admission_id"


def raw_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "admissions")


def distinct_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(raw_admissions(spark, tables_dir), KEY)


def healthcare_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, normalised record per stay."""
    return clean_admissions(raw_admissions(spark, tables_dir))


# ------------------------------------------------------------------ columns

def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_admissions(spark, tables_dir).where(F.col("name").isNotNull())
    return raw.select(KEY, "name", title_case("name").alias("name_title"))


def clean_hospital_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = distinct_stays(spark, tables_dir).where(F.col("hospital").isNotNull())
    return stays.groupBy(strip_trailing_commas("hospital").alias("hospital")).agg(F.count(F.lit(1)).alias("stays"))


def normalize_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = distinct_stays(spark, tables_dir)
    return stays.groupBy(normalize_test_result("test_results").alias("test_results")).agg(F.count(F.lit(1)).alias("stays"))


def length_of_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = distinct_stays(spark, tables_dir)
    a, d = parse_iso_timestamp("date_of_admission"), parse_iso_timestamp("discharge_date")
    return stays.select(KEY, a.alias("admitted"), d.alias("discharged"), floor_days_between(a, d).alias("length_of_stay"))


def healthcare_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return healthcare_clean_records(spark, tables_dir).select(KEY, "text_for_nlp")


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_stays(spark, tables_dir).select(KEY, "age", age_band("age").alias("age_group"))


def regex_filter_rows(spark: SparkSession, tables_dir: str, condition: str = "diabetes", doctor: str = "", hospital: str = "harrowmere") -> DataFrame:
    """Cleaned stays whose condition, doctor and hospital match the patterns;
    an empty pattern is no filter."""
    recs = healthcare_clean_records(spark, tables_dir)
    cond = F.lit(True)
    for col, pattern in (("medical_condition", condition), ("doctor", doctor), ("hospital", hospital)):
        if pattern:
            cond = cond & regex_contains(col, pattern)
    return recs.where(cond).select(KEY, "medical_condition", "hospital")


# ------------------------------------------------------------------ charts

def top_values_count(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Stays per raw medical condition, most frequent first."""
    out = charts.group_metric(distinct_stays(spark, tables_dir), "medical_condition", "count", limit=limit)
    return out.select("rank", "label", F.col("value").cast("long").alias("value"))


def top_groups_by_sum(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return charts.group_metric(healthcare_clean_records(spark, tables_dir), "hospital", "sum", "billing_amount", limit)


def top_groups_by_mean(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return charts.group_metric(healthcare_clean_records(spark, tables_dir), "doctor", "mean", "billing_amount", limit)


def age_band_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.age_band_summary(healthcare_clean_records(spark, tables_dir))


def billing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = healthcare_clean_records(spark, tables_dir)
    return recs.where(F.col("billing_amount").isNotNull()).select(KEY, "billing_amount")


def billing_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return charts.histogram(billing_values(spark, tables_dir), "billing_amount", bins)


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.field_profile(raw_admissions(spark, tables_dir))


# ------------------------------------------------------------------ splits

SPLIT_COLUMNS = ("admission_id", "split", "name", "medical_condition", "doctor", "hospital", "billing_amount", "length_of_stay", "text_for_nlp")


def random_split_80_20(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    keys = raw_admissions(spark, tables_dir).select(KEY).distinct()
    return exact_split(keys, KEY, fraction, seed).select(KEY, "split")


def prepare_split_tables(spark: SparkSession, tables_dir: str, out_dir: str, fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Clean, split and write the train and test tables (all cleaned
    columns); return both as re-read from the written files.

    Each run writes a folder of its own under ``out_dir``, so tables still
    being read stay whole. The split is a function of seed and key alone, so a
    rerun gives identical tables.
    """
    out_dir = f"{out_dir}/{uuid.uuid4().hex}"
    with temporary(healthcare_clean_records(spark, tables_dir)) as cleaned:
        split = exact_split(cleaned, KEY, fraction, seed)
        for side in ("train", "test"):
            write_table(split.where(F.col("split") == side).drop("split"), f"{out_dir}/{side}")
    train = spark.read.parquet(f"{out_dir}/train")
    test = spark.read.parquet(f"{out_dir}/test")
    return train, test


def healthcare_prepare_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = saved_folder(spark, tables_dir, "healthcare_split")
    train, test = prepare_split_tables(spark, tables_dir, out)
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return both.select(*SPLIT_COLUMNS)


# ------------------------------------------------------------------ index

RECORD_FIELDS = (
    "admission_id", "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor",
    "hospital", "insurance_provider", "billing_amount", "room_number", "admission_type", "discharge_date",
    "medication", "test_results", "length_of_stay", "text_for_nlp",
)


def build_healthcare_index(spark: SparkSession, tables_dir: str, max_terms: int = 5000):
    """Fit on the train split's text, weigh every cleaned stay."""
    split_dir = saved_folder(spark, tables_dir, "healthcare_split")
    train, test = prepare_split_tables(spark, tables_dir, split_dir)
    records = train.unionByName(test).select(*RECORD_FIELDS)
    return build_index(records, KEY, "text_for_nlp", max_terms=max_terms, fit_records=train, unique_keys=True)


def healthcare_index(spark: SparkSession, tables_dir: str, rebuild: bool = False):
    root = saved_folder(spark, tables_dir, "healthcare_index")
    if rebuild:
        return save_and_reload(spark, build_healthcare_index(spark, tables_dir), root, "healthcare")
    return load_or_build(spark, root, KEY, lambda: build_healthcare_index(spark, tables_dir), "healthcare")


def healthcare_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole indexing job; returns the saved postings."""
    return healthcare_index(spark, tables_dir, rebuild=True).postings.select(KEY, "term", "weight")


FALLBACK_FIELDS = ("admission_id", "name", "medical_condition", "doctor", "hospital", "medication", "test_results")


def build_fallback_index(spark: SparkSession, tables_dir: str, max_terms: int = 20000):
    recs = materialize(healthcare_fallback_text(raw_admissions(spark, tables_dir)).select(*FALLBACK_FIELDS, "text"))
    return build_index(recs, KEY, "text", max_terms=max_terms, unique_keys=True)


def fallback_index(spark: SparkSession, tables_dir: str):
    """The saved raw-field index, built and saved when missing or unreadable."""
    root = saved_folder(spark, tables_dir, "healthcare_fallback_index")
    return load_or_build(spark, root, KEY, lambda: build_fallback_index(spark, tables_dir), "healthcare_fallback")


def healthcare_fallback_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fallback_index(spark, tables_dir).postings.select(KEY, "term", "weight")


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed IDF of every term of the stays' document texts (no cap)."""
    docs = materialize(healthcare_clean_records(spark, tables_dir).select(KEY, "text_for_nlp"))
    n = docs.count()
    stats = term_totals(record_words(docs, KEY, "text_for_nlp", unique_keys=True))
    return stats.select("term", "df", smoothed_idf(F.col("df"), n).alias("idf"))


def records_source_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the saved index records when usable, else the raw export."""
    root = saved_folder(spark, tables_dir, "healthcare_index")

    def saved_records():
        location = latest_version(spark, root)
        if location is None:
            raise FileNotFoundError(root)
        return load_index_at(spark, location, KEY).records

    out = first_usable([("index", saved_records), ("raw", lambda: raw_admissions(spark, tables_dir))])
    return out.select("source", KEY, "name", "hospital")


# ------------------------------------------------------------------ search

SEARCH_FIELDS = ("name", "medical_condition", "doctor", "hospital", "billing_amount", "test_results")


def answer_healthcare(index, requests: DataFrame) -> DataFrame:
    """Filtered top-k hits of accepted healthcare requests with the shown fields."""
    hits = top_k_search(index.records, index.postings, index.vocabulary, requests, KEY, MAX_K["healthcare"], HEALTHCARE_FILTERS, vectors=index.vectors)
    out = attach_fields(hits, index.records, KEY, SEARCH_FIELDS)
    return out.select("request_id", "rank", KEY, "similarity", *SEARCH_FIELDS)


def healthcare_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = accepted(validated_requests(spark, tables_dir), "healthcare")
    return answer_healthcare(healthcare_index(spark, tables_dir), reqs)


def healthcare_snippet_search(spark: SparkSession, tables_dir: str, width: int = 250, placeholder: str = "...") -> DataFrame:
    reqs = accepted(validated_requests(spark, tables_dir), "healthcare")
    index = healthcare_index(spark, tables_dir)
    hits = top_k_search(index.records, index.postings, index.vocabulary, reqs, KEY, MAX_K["healthcare"], vectors=index.vectors)
    fields = ("name", "medical_condition", "doctor", "hospital", "medication", "test_results")
    out = attach_fields(hits, index.records, KEY, (*fields, "text_for_nlp"))
    return out.select("request_id", "rank", KEY, "similarity", *fields, shorten("text_for_nlp", width, placeholder).alias("snippet"))


KERNEL_WIDTH_LIMIT = 10


def answer_healthcare_kernel(index, requests: DataFrame) -> DataFrame:
    """Kernel-page hits over the raw-field index. The fidelity kernel is used
    only for indexes of at most ten terms; wider ones score by cosine."""
    n_terms = index.vocabulary.count()
    if n_terms <= KERNEL_WIDTH_LIMIT:
        hits = kernel_search_postings(index.records, index.postings, index.vocabulary, requests, KEY, MAX_K["healthcare_kernel"])
        metric = "kernel"
    else:
        hits = top_k_search(index.records, index.postings, index.vocabulary, requests, KEY, MAX_K["healthcare_kernel"], vectors=index.vectors)
        metric = "cosine"
    fields = ("name", "medical_condition", "doctor", "hospital")
    out = attach_fields(hits, index.records, KEY, fields)
    return out.select("request_id", "rank", KEY, F.col("similarity").alias("score"), F.lit(metric).alias("metric"), *fields)


def healthcare_kernel_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = accepted(validated_requests(spark, tables_dir), "healthcare_kernel")
    return answer_healthcare_kernel(fallback_index(spark, tables_dir), reqs)


def document_pca_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.pca import pca_2d

    index = healthcare_index(spark, tables_dir)
    return pca_2d(index.records.select(KEY), index.postings, index.vocabulary, KEY)
