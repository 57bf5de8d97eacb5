"""String column expressions used by record cleaning, indexing and display.

Every function takes and returns a ``Column`` built only from Spark SQL
built-ins, so the work stays inside the JVM and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags: (?U) turns on Unicode character classes and Unicode case
# folding, so \s, \w and case-insensitive matching behave like Python's str.
UNICODE = "(?U)"

# Runs of Unicode letters and runs of anything else, in order.
_LETTER_OR_OTHER_RUNS = r"(\p{L}+|\P{L}+)"

# Tokens: maximal runs of at least two Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c: Column | str) -> Column:
    """Null becomes empty text; everything else is kept as is."""
    return F.coalesce(as_col(c).cast("string"), F.lit(""))


def title_case(c: Column | str) -> Column:
    """Each run of letters starts upper case and continues lower case.

    Unlike ``initcap`` this capitalises after apostrophes, hyphens and
    digits (``o'neil-smith`` -> ``O'Neil-Smith``, ``3rd`` -> ``3Rd``) and
    never trims or collapses white space.
    """
    runs = F.regexp_extract_all(as_col(c), F.lit(_LETTER_OR_OTHER_RUNS), 1)
    def fix(run: Column) -> Column:
        first = F.upper(F.substring(run, 1, 1))  # may be two letters: \u00df becomes SS
        rest = F.concat(first.substr(F.lit(2), F.length(first)), run.substr(F.lit(2), F.length(run)))
        return F.when(run.rlike(r"^\p{L}"), F.concat(F.substring(first, 1, 1), F.lower(rest))).otherwise(run)

    fixed = F.transform(runs, fix)
    return F.when(as_col(c).isNotNull(), F.array_join(fixed, ""))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, line breaks too)."""
    return F.regexp_replace(as_col(c), UNICODE + r"\A\s+|\s+\z", "")


def strip_trailing_commas(c: Column | str) -> Column:
    """Delete one trailing run of commas, then the outer white space.

    Commas go first, so ``"Smith, "`` becomes ``"Smith,"``.
    """
    return strip_unicode_space(F.regexp_replace(as_col(c), r",+\z", ""))


def normalize_test_result(c: Column | str) -> Column:
    """Lower-case, map the exact value ``abnormal sample data`` to ``abnormal``,
    then title-case. Null counts as empty text; padding is kept."""
    low = F.lower(empty_if_null(c))
    return title_case(F.when(low == F.lit("abnormal sample data"), F.lit("abnormal")).otherwise(low))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(as_col(c), F.lit(UNICODE + r"\S+")), F.lit(0)).cast("long")


def collapse_space(c: Column | str) -> Column:
    """Every run of Unicode white space becomes one space; outer space is removed."""
    return strip_unicode_space(F.regexp_replace(as_col(c), UNICODE + r"\s+", " "))


def shorten(c: Column | str, width: int, placeholder: str = " [...]") -> Column:
    """Shorten text to ``width`` characters at a word boundary.

    White space is collapsed first. Text that then fits is returned whole.
    Otherwise the longest prefix of whole words (a break may also follow a
    hyphen inside a hyphenated word) that fits together with ``placeholder``
    is kept; if no word fits only the stripped placeholder remains. Null
    gives empty text.
    """
    text = collapse_space(empty_if_null(c))
    room = width - len(placeholder)
    if room < 1:
        cut = F.lit("")
    else:
        # Letters in the sense of a word character that is not a digit.
        let = r"[^\d\W]"
        boundary = r"(?:(?= )|(?<=" + let + let + "-|" + let + "-" + let + "-)(?=" + let + "-?" + let + "))"
        pattern = UNICODE + r"(?s)^(.{1," + str(room) + "})" + boundary
        cut = F.regexp_extract(text, pattern, 1)
    shortened = F.when(cut == F.lit(""), F.lit(placeholder.lstrip())).otherwise(F.concat(cut, F.lit(placeholder)))
    return F.when(F.length(text) <= F.lit(width), text).otherwise(shortened)


def regex_contains(c: Column | str, pattern: str) -> Column:
    """Case-insensitive (Unicode) unanchored regular-expression match.

    A null cell never matches.
    """
    return F.coalesce(as_col(c).cast("string").rlike("(?iU)" + pattern), F.lit(False))


def tokens(c: Column | str) -> Column:
    """Lower-cased word tokens of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(empty_if_null(c)), F.lit(TOKEN_PATTERN), 0)


def unigrams_and_bigrams(toks: Column) -> Column:
    """The tokens followed by every pair of neighbouring tokens joined by a space."""
    n_pairs = F.greatest(F.size(toks) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(toks, 1, n_pairs),
        F.slice(toks, 2, n_pairs),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.concat(toks, pairs)


def python_float_text(c: Column | str) -> Column:
    """Render a double the way Python's ``str(float)`` does, in plain decimal
    notation: ``47.73``, ``2.0``, ``10000000.0``, ``0.0001``. Null gives null."""
    x = as_col(c).cast("double")
    spark_text = x.cast("string")
    dec_text = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38, 17)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(spark_text.contains("E"), dec_text).otherwise(spark_text)
