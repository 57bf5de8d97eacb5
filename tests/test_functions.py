import datetime as dt

import pytest
from pyspark.sql import functions as F

from recsift.functions.text import (
    normalize_test_result, python_float_text, shorten, strip_trailing_commas, title_case, tokens,
    unigrams_and_bigrams, word_count,
)
from recsift.functions.values import (
    age_band, floor_days_between, funding_category, impact_category, parse_integral, parse_iso_timestamp,
    parse_number, round_half_even,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    got = one_col(spark, ["bObBy o'neil-smith", "govt, NGOs", "k-12 3rd grade", "  padded\tname ", "élodie ÉCOLE", None], title_case)
    assert got == ["Bobby O'Neil-Smith", "Govt, Ngos", "K-12 3Rd Grade", "  Padded\tName ", "Élodie École", None]
    twice = one_col(spark, got[:5], title_case)
    assert twice == got[:5]


def test_strip_trailing_commas(spark):
    got = one_col(spark, ["Sons Ltd,,", "Smith, ", " A, B\t", ",", "Mid, dle", None], strip_trailing_commas)
    assert got == ["Sons Ltd", "Smith,", "A, B", "", "Mid, dle", None]


def test_normalize_test_result(spark):
    got = one_col(spark, ["abnormal sample data", "ABNORMAL SAMPLE DATA", "abnormal sample data ", " normal", None], normalize_test_result)
    assert got == ["Abnormal", "Abnormal", "Abnormal Sample Data ", " Normal", ""]


def test_parse_number(spark):
    raw = [" 3.5 ", "1e3", "1,200", "1d", "12.5f", "NaN", "nan", "n/a", "-", "", None, "-2.5E-1", "1e999", ".5", "7."]
    got = one_col(spark, raw, parse_number)
    assert got == [3.5, 1000.0, None, None, None, None, None, None, None, None, None, -0.25, None, 0.5, 7.0]


def test_parse_integral(spark):
    assert one_col(spark, ["2019", "2019.0", " 2019", "unknown", "2019.5", None], parse_integral) == [2019, 2019, 2019, None, None, None]


def test_round_half_even_on_product(spark):
    got = one_col(spark, [0.125, 1.005, 2.665, 2.675], lambda c: round_half_even(c, 2), "double")
    assert got == [0.12, 1.0, 2.66, 2.68]


def test_dates_and_length_of_stay(spark):
    got = one_col(spark, ["2024-01-31", "02/03/2024", "bad", "", "2023-12-18 00:38:31", "2024-02-30"], parse_iso_timestamp)
    assert got == [dt.datetime(2024, 1, 31), None, None, None, dt.datetime(2023, 12, 18, 0, 38, 31), None]
    df = spark.createDataFrame(
        [("2024-01-01 00:00:00", "2024-01-01 02:00:00"), ("2024-01-01 02:00:00", "2024-01-01 00:00:00"), ("2024-01-01", "bad")],
        "a string, b string",
    )
    days = [r[0] for r in df.select(floor_days_between(parse_iso_timestamp("a"), parse_iso_timestamp("b"))).collect()]
    assert days == [0, -1, None]


def test_bins(spark):
    assert one_col(spark, [0.0, 20.0, 20.5, 200.0, 201.0, None], age_band, "double") == [None, "0-20", "21-40", "81+", None, None]
    assert one_col(spark, [0.0, 1.0, 1.01, 100.0, 100.01], funding_category, "double") == ["Low", "Low", "Medium", "Very High", None]
    assert one_col(spark, [0.0, 0.3, 0.31, 1.0, 1.2], impact_category, "double") == [
        "Low Impact", "Low Impact", "Medium Impact", "Very High Impact", None,
    ]


def test_word_count(spark):
    assert one_col(spark, ["a b\tc\nd", "   ", None, "one"], word_count) == [4, 0, 0, 1]


@pytest.mark.parametrize(
    "width,expected",
    [(5, "..."), (13, "alpha beta..."), (19, "alpha beta well-..."), (40, "alpha beta well-known gamma")],
)
def test_shorten(spark, width, expected):
    got = one_col(spark, ["alpha  beta well-known gamma"], lambda c: shorten(c, width, "..."))
    assert got == [expected]


def test_shorten_default_placeholder_and_null(spark):
    text = "word " * 40
    got = one_col(spark, [text, None], lambda c: shorten(c, 150))
    assert got[0].endswith(" [...]") and len(got[0]) <= 150
    assert got[1] == ""


def test_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("Funding, funding & bonds! a ÉCOLE_1 x",)], "t string")
    row = df.select(unigrams_and_bigrams(tokens(F.col("t"))).alias("terms")).first()
    assert row.terms == [
        "funding", "funding", "bonds", "école_1", "funding funding", "funding bonds", "bonds école_1",
    ]


def test_python_float_text(spark):
    got = one_col(spark, [47.73, 2.0, 1e7, 0.0001, 271.9, None], python_float_text, "double")
    assert got == ["47.73", "2.0", "10000000.0", "0.0001", "271.9", None]
