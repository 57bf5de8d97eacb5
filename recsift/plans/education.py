"""Education jobs over the policy export.

Cleaning, profiles and categories of policies; the stratified preparation
split and its CSV export; TF-IDF statistics of the cleaned corpus; the
served index (fitted on cleaned train text, applied to raw-valued text);
filtered search; and kernel, dense and digest search over the saved narrow
policy vectors. Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import empty_if_null, shorten
from ..operators import charts, profile
from ..operators.indexing import build_index, index_shape, materialize, top_terms
from ..operators.interim import temporary
from ..operators.kernel import MAX_KERNEL_WIDTH, dense_top_k, first_record_per_key, kernel_scores, rank_hits, term_query_vectors
from ..operators.places import own_places
from ..operators.prepare import clean_policies, policy_fallback_text, policy_raw_text
from ..operators.related import most_similar
from ..operators.requests import EDUCATION_FILTERS, MAX_K, accepted
from ..operators.search import all_row_scores, attach_fields, top_k_search
from ..operators.splits import exact_split, with_stratum_size
from ..operators.term_vectors import counts_by_record, record_words, term_totals
from ..operators.tfidf import choose_terms, query_vectors
from ..sources.csv import read_csv, write_csv
from ..sources.tables import read_table, write_table
from .common import load_or_build, save_and_reload, saved_folder, validated_requests

KEY = "record_id"
STRATA = ("sector", "status")
DEMO_QUERY = "policy to support rural education with free materials"

CLEAN_COLUMNS = (
    "record_id", "policy_id", "title", "sector", "region", "year", "target_group", "status",
    "funding_million_usd", "impact_score", "stakeholders", "funding_category", "impact_category",
    "summary_word_count", "goals_word_count", "fulltext_word_count", "total_text_length", "text_for_nlp",
)


def raw_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policies")


def cleaned_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cleaned columns, including the passed-through texts."""
    return clean_policies(raw_policies(spark, tables_dir))


def education_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_policies(spark, tables_dir).select(*CLEAN_COLUMNS)


def education_policy_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy_raw_text(raw_policies(spark, tables_dir)).select(KEY, empty_if_null("policy_id").alias("policy_id"), "text_for_nlp")


def funding_impact_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_policies(spark, tables_dir).select(
        KEY, "funding_million_usd", "funding_category", "impact_score", "impact_category"
    )


def policy_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_policies(spark, tables_dir).select(
        KEY, "summary_word_count", "goals_word_count", "fulltext_word_count", "total_text_length"
    )


def policy_snippets(spark: SparkSession, tables_dir: str, width: int = 150, placeholder: str = " [...]") -> DataFrame:
    return raw_policies(spark, tables_dir).select(KEY, shorten("summary", width, placeholder).alias("snippet"))


def year_filter(spark: SparkSession, tables_dir: str, year: str = "2020") -> DataFrame:
    """Raw policies whose year text equals ``year`` exactly."""
    return raw_policies(spark, tables_dir).where(F.col("year") == F.lit(year)).select(KEY, "year")


def first_record_per_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = first_record_per_key(raw_policies(spark, tables_dir), "policy_id", KEY, ["title", "sector", "year", "summary"])
    return out.select("policy_id", KEY, "n_records", "title", "sector", "year", "summary")


# ------------------------------------------------------------------ profiles

def category_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.top_values(raw_policies(spark, tables_dir), ["sector", "status", "region"], 3)


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.numeric_profile(cleaned_policies(spark, tables_dir), ["year", "funding_million_usd", "impact_score"])


def funding_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return charts.histogram(cleaned_policies(spark, tables_dir), "funding_million_usd", bins)


# ------------------------------------------------------------------ splits

def singleton_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    sized = with_stratum_size(cleaned_policies(spark, tables_dir).select(KEY, *STRATA), STRATA)
    return sized.select(
        KEY, *STRATA, "stratum_size",
        F.when(F.col("stratum_size") >= 2, F.lit("valid")).otherwise(F.lit("remainder")).alias("side"),
    )


def stratified_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return exact_split(cleaned_policies(spark, tables_dir), KEY, fraction, seed, STRATA)


def stratified_split_sector_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split(spark, tables_dir).select(KEY, *STRATA, "split")


def prepare_split_tables(spark: SparkSession, tables_dir: str, out_dir: str, profiles: bool = True) -> dict[str, DataFrame]:
    """Profile the raw table, clean and split it, write train and test,
    profile the cleaned table and both sides. Returns the re-read sides and
    (with ``profiles``) the profiles. Each run writes a folder of its own under
    ``out_dir``, so tables still being read stay whole."""
    raw = raw_policies(spark, tables_dir)
    out_dir = f"{out_dir}/{uuid.uuid4().hex}"
    with temporary(cleaned_policies(spark, tables_dir)) as cleaned:
        split = exact_split(cleaned, KEY, strata=STRATA)
        for side in ("train", "test"):
            write_table(split.where(F.col("split") == side).drop("split"), f"{out_dir}/{side}")
        sides = {side: spark.read.parquet(f"{out_dir}/{side}") for side in ("train", "test")}
        if not profiles:
            return sides
        tables = {"raw": raw, "cleaned": cleaned, **sides}
        table_profiles = reduce(DataFrame.unionByName, [profile.table_profile(table, name) for name, table in tables.items()])
        table_profiles.write.mode("overwrite").parquet(f"{out_dir}/profiles")
    return {**sides, "profiles": spark.read.parquet(f"{out_dir}/profiles")}


def education_prepare_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = saved_folder(spark, tables_dir, "education_split")
    sides = prepare_split_tables(spark, tables_dir, out)
    both = sides["train"].withColumn("split", F.lit("train")).unionByName(sides["test"].withColumn("split", F.lit("test")))
    return both.select(KEY, "split", *STRATA, "policy_id", "text_for_nlp")


def csv_export_reimport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the train side as header CSV, read it back with its schema, and
    compare every column of every record."""
    out = saved_folder(spark, tables_dir, "education_split")
    train = prepare_split_tables(spark, tables_dir, out, profiles=False)["train"]
    path = f"{out}/train_csv"
    write_csv(train, path)
    back = read_csv(spark, path, train.schema)
    a = train.alias("a")
    b = back.alias("b")
    same = F.lit(True)
    for c in train.columns:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    joined = a.join(b, F.col(f"a.{KEY}") == F.col(f"b.{KEY}"), "full")
    return joined.select(F.coalesce(F.col(f"a.{KEY}"), F.col(f"b.{KEY}")).alias(KEY), F.coalesce(same, F.lit(False)).alias("same"))


# ------------------------------------------------------------------ corpus statistics

def _cleaned_corpus(spark: SparkSession, tables_dir: str):
    """Cleaned policy texts and the fitted 5,000-term vocabulary."""
    docs = cleaned_policies(spark, tables_dir).select(KEY, "text_for_nlp")
    return docs, choose_terms(term_totals(record_words(docs, KEY, "text_for_nlp")), docs.count(), 5000)


def term_counts_full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_by_record(record_words(raw_policies(spark, tables_dir), KEY, "full_text"), KEY)


def vocabulary_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, vocab = _cleaned_corpus(spark, tables_dir)
    return vocab.terms


def cleaned_index(spark: SparkSession, tables_dir: str):
    docs = cleaned_policies(spark, tables_dir).select(KEY, "text_for_nlp")
    return build_index(docs, KEY, "text_for_nlp", max_terms=5000)


def tfidf_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_index(spark, tables_dir).postings


def index_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx = cleaned_index(spark, tables_dir)
    return index_shape(idx.records, idx.vocabulary, idx.postings)


def index_top_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return top_terms(cleaned_index(spark, tables_dir).postings, n)


def term_cloud_weights(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    top = top_terms(cleaned_index(spark, tables_dir).postings, n)
    # At most n rows here, so one window over all of them is cheap.
    return top.select("rank", "term", (F.col("total_weight") / F.max("total_weight").over(Window.partitionBy(F.lit(1)))).alias("relative"))


def cosine_scores_all_rows(spark: SparkSession, tables_dir: str, query: str = DEMO_QUERY) -> DataFrame:
    idx = cleaned_index(spark, tables_dir)
    q = spark.createDataFrame([(0, query)], "request_id long, query_text string")
    return all_row_scores(idx.records, idx.postings, idx.vocabulary, q, KEY)


# ------------------------------------------------------------------ served index

#: What a search hit can show of a policy, as the export has it.
HIT_FIELDS = (
    "policy_id", "title", "sector", "region", "year", "target_group", "status", "funding_million_usd", "impact_score", "stakeholders", "summary", "goals",
)
RECORD_FIELDS = (KEY, *HIT_FIELDS, "full_text", "text_for_nlp")


def build_education_index(spark: SparkSession, tables_dir: str, max_terms: int = 5000):
    split_dir = saved_folder(spark, tables_dir, "education_split")
    train = prepare_split_tables(spark, tables_dir, split_dir, profiles=False)["train"]
    records = policy_raw_text(raw_policies(spark, tables_dir)).select(*RECORD_FIELDS)
    return build_index(records, KEY, "text_for_nlp", max_terms=max_terms, fit_records=train.select(KEY, "text_for_nlp"), fit_text_col="text_for_nlp")


def education_index(spark: SparkSession, tables_dir: str, rebuild: bool = False):
    root = saved_folder(spark, tables_dir, "education_index")
    if rebuild:
        return save_and_reload(spark, build_education_index(spark, tables_dir), root, "education")
    return load_or_build(spark, root, KEY, lambda: build_education_index(spark, tables_dir), "education")


def education_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return education_index(spark, tables_dir, rebuild=True).postings.select(KEY, "term", "weight")


def build_kernel_fallback_index(spark: SparkSession, tables_dir: str, max_terms: int = 25000):
    recs = policy_fallback_text(raw_policies(spark, tables_dir)).select(KEY, *HIT_FIELDS, "full_text", "text")
    return build_index(recs, KEY, "text", max_terms=max_terms)


def kernel_fallback_index(spark: SparkSession, tables_dir: str):
    """The saved text index that answers kernel requests when there is no narrow one."""
    root = saved_folder(spark, tables_dir, "education_fallback_index")
    return load_or_build(spark, root, KEY, lambda: build_kernel_fallback_index(spark, tables_dir), "education_fallback")


def education_kernel_fallback_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_kernel_fallback_index(spark, tables_dir).postings


SEARCH_FIELDS = ("policy_id", "title", "sector", "region", "year", "status")


def answer_education(index, requests: DataFrame) -> DataFrame:
    """Filtered top-k hits of accepted education requests with the shown fields."""
    hits = top_k_search(index.records, index.postings, index.vocabulary, requests, KEY, MAX_K["education"], EDUCATION_FILTERS, vectors=index.vectors)
    out = attach_fields(hits, index.records, KEY, SEARCH_FIELDS)
    return out.select("request_id", "rank", KEY, "similarity", *SEARCH_FIELDS)


def education_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = accepted(validated_requests(spark, tables_dir), "education")
    return answer_education(education_index(spark, tables_dir), reqs)


def education_snippet_search(spark: SparkSession, tables_dir: str, width: int = 150) -> DataFrame:
    """Education hits ready for display: the shown fields, the similarity,
    and summary and goals shortened to ``width`` characters at a word
    boundary (placeholder `` [...]``)."""
    hits = education_search_batch(spark, tables_dir)
    texts = raw_policies(spark, tables_dir).select(KEY, "summary", "goals")
    out = hits.join(texts, KEY, "left")
    return out.select(
        "request_id", "rank", KEY, "similarity", *SEARCH_FIELDS,
        shorten("summary", width).alias("summary_snippet"), shorten("goals", width).alias("goals_snippet"),
    )


# ------------------------------------------------------------------ narrow vectors

KERNEL_QUERY = [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def fidelity_kernel_scores(spark: SparkSession, tables_dir: str, query: list[float] | None = None) -> DataFrame:
    vectors = read_table(spark, tables_dir, "policy_vectors")
    return kernel_scores(vectors, KEY, query or KERNEL_QUERY)


def _kernel_inputs(spark: SparkSession, tables_dir: str):
    reqs = accepted(validated_requests(spark, tables_dir), "education_kernel")
    terms = read_table(spark, tables_dir, "kernel_terms")
    vectors = read_table(spark, tables_dir, "policy_vectors")
    return reqs, terms, vectors


def kernel_metric(terms: DataFrame) -> str:
    """``kernel`` for a vocabulary of at most ten terms, else ``cosine``."""
    return "kernel" if terms.count() <= MAX_KERNEL_WIDTH else "cosine"


def vector_hits(requests: DataFrame, terms: DataFrame, vectors: DataFrame, metric: str) -> DataFrame:
    """``(request_id, rank, record_id, score, policy_id)`` over the saved
    narrow vectors."""
    qv = term_query_vectors(requests, terms)
    scored = dense_top_k(vectors.select(KEY, "vector"), KEY, qv, MAX_K["education_kernel"], metric)
    return rank_hits(scored, requests, KEY).join(vectors.select(KEY, "policy_id"), KEY)


def kernel_hits(spark: SparkSession, tables_dir: str, metric: str = "kernel") -> DataFrame:
    reqs, terms, vectors = _kernel_inputs(spark, tables_dir)
    return vector_hits(reqs, terms, vectors, metric)


def answer_education_kernel(requests: DataFrame, terms: DataFrame, vectors: DataFrame, policies: DataFrame) -> DataFrame:
    """Kernel hits with the metadata of the first record carrying each hit's
    policy id (title ``Unknown`` when there is none)."""
    metric = kernel_metric(terms)
    hits = vector_hits(requests, terms, vectors, metric)
    first = first_record_per_key(policies, "policy_id", KEY, ["title", "sector", "year", "summary"]).drop(KEY)
    out = hits.join(first, "policy_id", "left")
    return out.select(
        "request_id", "rank", KEY, "policy_id", "score", F.lit(metric).alias("metric"),
        F.when(F.col("n_records").isNull(), "Unknown").otherwise(F.col("title")).alias("title"), "sector", "year", "summary",
    )


def education_kernel_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs, terms, vectors = _kernel_inputs(spark, tables_dir)
    return answer_education_kernel(reqs, terms, vectors, raw_policies(spark, tables_dir))


def answer_education_fallback(index, requests: DataFrame) -> DataFrame:
    """Hits of kernel requests by cosine over a text index. Sector, year and
    summary are those of the earliest record with the hit's policy id."""
    hits = top_k_search(index.records, index.postings, index.vocabulary, requests, KEY, MAX_K["education_kernel"], vectors=index.vectors)
    hits = attach_fields(hits, index.records, KEY, ["policy_id", "title"])
    first = first_record_per_key(index.records, "policy_id", KEY, ["sector", "year", "summary"]).drop(KEY)
    return hits.join(first, "policy_id", "left").select(
        "request_id", "rank", KEY, "policy_id", F.col("similarity").alias("score"), F.lit("cosine").alias("metric"), "title", "sector", "year", "summary",
    )


def education_fallback_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education kernel requests answered from the text index, for when no narrow index is usable."""
    return answer_education_fallback(kernel_fallback_index(spark, tables_dir), accepted(validated_requests(spark, tables_dir), "education_kernel"))


def related_policies(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most similar other records of every policy record, with all fields a hit can show."""
    index = kernel_fallback_index(spark, tables_dir)
    related = most_similar(index.records, index.postings, index.vocabulary, KEY, k)
    shown = index.records.select(F.col(KEY).alias(f"related_{KEY}"), *HIT_FIELDS)
    return related.join(shown, f"related_{KEY}").select(KEY, "rank", f"related_{KEY}", "similarity", *HIT_FIELDS)


def title_search_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At which place every policy comes up when its own title is searched for.

    The mean reciprocal place and the share of policies among the first three
    are saved as the table ``education_title_quality``.
    """
    index = cleaned_index(spark, tables_dir)
    titles = cleaned_policies(spark, tables_dir).select(KEY, "title")
    places = own_places(index.records, index.postings, index.vocabulary, query_vectors(titles, KEY, "title", index.vocabulary), KEY)
    ranks = materialize(titles.select(KEY).join(places, KEY, "left").select(
        KEY, F.col("place").alias("own_rank"), F.coalesce(1 / F.col("place"), F.lit(0.0)).alias("reciprocal_rank")
    ))
    found = F.coalesce(F.col("own_rank") <= 3, F.lit(False)).cast("double")
    summary = ranks.agg(F.avg("reciprocal_rank").alias("mean_reciprocal_rank"), F.avg(found).alias("share_in_first_3"))
    summary.write.mode("overwrite").parquet(saved_folder(spark, tables_dir, "education_title_quality"))
    return ranks


def dense_vector_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = kernel_hits(spark, tables_dir, "cosine")
    meta = raw_policies(spark, tables_dir).select(KEY, "title", "summary")
    return hits.join(meta, KEY, "left").select("request_id", "rank", KEY, "score", "title", "summary")


def policy_result_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One markdown digest per accepted kernel search request."""
    from ..operators.digest import result_digest

    reqs, terms, vectors = _kernel_inputs(spark, tables_dir)
    hits = vector_hits(reqs, terms, vectors, kernel_metric(terms))
    return result_digest(reqs, hits, raw_policies(spark, tables_dir))
