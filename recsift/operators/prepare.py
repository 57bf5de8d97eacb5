"""Cleaning of the three raw exports into typed, normalised records.

All steps are column expressions (``withColumns``) over one pass of the
data; the only shuffle is the de-duplication of re-delivered copies, which
partitions the records by their key. That partitioning is what the indexing
step wants too (term counts are grouped by record key), so it is reused
rather than repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    empty_if_null,
    normalize_test_result,
    python_float_text,
    strip_trailing_commas,
    title_case,
    word_count,
)
from ..functions.values import (
    floor_days_between,
    funding_category,
    impact_category,
    parse_integral,
    parse_iso_timestamp,
    parse_number,
    round_half_even,
)


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose repeated keys are identical copies."""
    return df.dropDuplicates([key])


def _labelled(parts: list[tuple[str, Column]]) -> Column:
    """``label0 value0 label1 value1 ...`` with null values as empty text."""
    pieces: list[Column] = []
    for label, value in parts:
        pieces.append(F.lit(label))
        pieces.append(empty_if_null(value))
    return F.concat(*pieces)


# ---------------------------------------------------------------- healthcare

HEALTHCARE_TEXT_FIELDS = (
    "name", "medical_condition", "doctor", "hospital", "medication", "test_results",
)


def healthcare_document_text(df: DataFrame) -> Column:
    """Lower-cased labelled document of a cleaned stay (the index's fit text)."""
    c = F.col
    return F.lower(
        _labelled(
            [
                ("Patient ", c("name")),
                (", Age ", c("age").cast("string")),
                (", Gender ", c("gender")),
                (", Blood Type ", c("blood_type")),
                (", Condition: ", c("medical_condition")),
                (". Doctor: ", c("doctor")),
                (". Hospital: ", c("hospital")),
                (". Insurance: ", c("insurance_provider")),
                (". Room Number: ", c("room_number").cast("string")),
                (". Admission Type: ", c("admission_type")),
                (". Medication: ", c("medication")),
                (". Test Results: ", c("test_results")),
                (". Length of Stay: ", c("length_of_stay").cast("string")),
            ]
        )
    )


HEALTHCARE_COLUMNS = (
    "admission_id", "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission",
    "doctor", "hospital", "insurance_provider", "billing_amount", "room_number", "admission_type",
    "discharge_date", "medication", "test_results", "length_of_stay", "text_for_nlp",
)


def clean_admissions(raw: DataFrame) -> DataFrame:
    """One typed, normalised record per stay.

    Null text becomes empty text; names are title-cased; hospitals lose
    trailing commas and outer white space; test results are normalised;
    billing is parsed and rounded to 2 places; dates are parsed strictly and
    the floored length of stay derived; ``text_for_nlp`` is added.
    """
    df = distinct_by_key(raw, "admission_id")
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    df = df.withColumns({name: empty_if_null(name) for name in text_cols})
    df = df.withColumns(
        {
            "name": title_case("name"),
            "hospital": strip_trailing_commas("hospital"),
            "test_results": normalize_test_result("test_results"),
            "billing_amount": round_half_even(parse_number("billing_amount"), 2),
            "date_of_admission": parse_iso_timestamp("date_of_admission"),
            "discharge_date": parse_iso_timestamp("discharge_date"),
        }
    )
    df = df.withColumn("length_of_stay", floor_days_between("date_of_admission", "discharge_date"))
    df = df.withColumn("text_for_nlp", healthcare_document_text(df))
    return df.select(*HEALTHCARE_COLUMNS)


def healthcare_fallback_text(raw: DataFrame) -> DataFrame:
    """Raw stays with the six identifying fields joined by single spaces
    (a null field adds nothing)."""
    df = distinct_by_key(raw, "admission_id")
    return df.withColumn("text", F.concat_ws(" ", *[F.col(n) for n in HEALTHCARE_TEXT_FIELDS]))


# ---------------------------------------------------------------- education

POLICY_TITLE_CASED = ("title", "sector", "region", "target_group", "status", "stakeholders")


def policy_document_text(
    policy_id: Column, title: Column, sector: Column, region: Column, year: Column,
    target_group: Column, status: Column, funding: Column, impact: Column,
    stakeholders: Column, summary: Column, goals: Column, full_text: Column,
) -> Column:
    """Lower-cased labelled policy document; the arguments are text columns."""
    return F.lower(
        _labelled(
            [
                ("Policy ID: ", policy_id),
                (". Title: ", title),
                (". Sector: ", sector),
                (". Region: ", region),
                (". Year: ", year),
                (". Target Group: ", target_group),
                (". Status: ", status),
                (". Funding: $", funding),
                ("M USD. Impact Score: ", impact),
                (". Stakeholders: ", stakeholders),
                (". Summary: ", summary),
                (". Goals: ", goals),
                (". Full Description: ", full_text),
            ]
        )
    )


EDUCATION_COLUMNS = (
    "record_id", "policy_id", "title", "sector", "region", "year", "target_group", "status",
    "funding_million_usd", "impact_score", "stakeholders", "summary", "goals", "full_text",
    "funding_category", "impact_category", "summary_word_count", "goals_word_count",
    "fulltext_word_count", "total_text_length", "text_for_nlp",
)


def clean_policies(raw: DataFrame) -> DataFrame:
    """One cleaned record per policy record.

    Six label columns are title-cased; funding (2 places) and impact (3
    places) are parsed and rounded; the year is kept only when integral;
    categories, word counts and the lower-cased document text are added.
    """
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    df = raw.withColumns({name: empty_if_null(name) for name in text_cols})
    df = df.withColumns({name: title_case(name) for name in POLICY_TITLE_CASED})
    df = df.withColumns(
        {
            "funding_million_usd": round_half_even(parse_number("funding_million_usd"), 2),
            "impact_score": round_half_even(parse_number("impact_score"), 3),
            "year": parse_integral("year"),
        }
    )
    df = df.withColumns(
        {
            "funding_category": funding_category("funding_million_usd"),
            "impact_category": impact_category("impact_score"),
            "summary_word_count": word_count("summary"),
            "goals_word_count": word_count("goals"),
            "fulltext_word_count": word_count("full_text"),
        }
    )
    df = df.withColumn(
        "total_text_length",
        F.col("summary_word_count") + F.col("goals_word_count") + F.col("fulltext_word_count"),
    )
    c = F.col
    df = df.withColumn(
        "text_for_nlp",
        policy_document_text(
            c("policy_id"), c("title"), c("sector"), c("region"), c("year").cast("string"),
            c("target_group"), c("status"), python_float_text("funding_million_usd"),
            python_float_text("impact_score"), c("stakeholders"), c("summary"), c("goals"),
            c("full_text"),
        ),
    )
    return df.select(*EDUCATION_COLUMNS)


def policy_raw_text(raw: DataFrame) -> DataFrame:
    """Every raw policy record with a document text of its uncleaned values
    (null as empty text, numbers exactly as their raw text)."""
    c = F.col
    text = policy_document_text(
        c("policy_id"), c("title"), c("sector"), c("region"), c("year"), c("target_group"),
        c("status"), c("funding_million_usd"), c("impact_score"), c("stakeholders"),
        c("summary"), c("goals"), c("full_text"),
    )
    return raw.withColumn("text_for_nlp", text)


EDUCATION_FALLBACK_FIELDS = ("title", "summary", "goals", "sector", "region")


def policy_fallback_text(raw: DataFrame) -> DataFrame:
    """Raw policies with title, summary, goals, sector and region joined by
    single spaces, null fields skipped."""
    return raw.withColumn("text", F.concat_ws(" ", *[F.col(n) for n in EDUCATION_FALLBACK_FIELDS]))


# ---------------------------------------------------------------- financial

NEWS_COLUMNS = (
    "news_id", "date", "headline", "market_event", "index_change_percent", "trading_volume",
    "sector", "sentiment", "impact_level", "related_company", "market_text",
)


def market_text(headline: Column, event: Column, sector: Column, sentiment: Column) -> Column:
    """Headline, event, sector and sentiment joined by single spaces; a null
    field is empty text, so its spaces remain."""
    sp = F.lit(" ")
    return F.concat(
        empty_if_null(headline), sp, empty_if_null(event), sp, empty_if_null(sector), sp,
        empty_if_null(sentiment),
    )


def clean_news(raw: DataFrame) -> DataFrame:
    """One prepared record per news item: numbers parsed (not rounded),
    missing headlines as empty text, and the market text for indexing."""
    df = distinct_by_key(raw, "news_id")
    df = df.withColumns(
        {
            "index_change_percent": parse_number("index_change_percent"),
            "trading_volume": parse_number("trading_volume"),
            "headline": empty_if_null("headline"),
        }
    )
    df = df.withColumn(
        "market_text",
        market_text(F.col("headline"), F.col("market_event"), F.col("sector"), F.col("sentiment")),
    )
    return df.select(*NEWS_COLUMNS)
