"""Numeric, date and binning column expressions.

Exports arrive with numbers and dates as text. These helpers parse them
strictly (bad input becomes null, never an error, never NaN) and derive the
small categorical labels the charts use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col, strip_unicode_space

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a bare fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An ISO day, optionally followed by a space and a time of day.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

MICROS_PER_DAY = 86_400_000_000


def parse_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number is null.

    Outer white space is ignored. ``1,200``, ``1d``, ``NaN``, ``n/a`` and
    empty text give null, and so does a value too large for a double.
    """
    text = strip_unicode_space(as_col(c).cast("string"))
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def parse_integral(c: Column | str) -> Column:
    """Text to a whole number: ``2019`` and ``2019.0`` give 2019; fractions,
    junk and null give null."""
    value = parse_number(c)
    return F.when((value == F.floor(value)) & (F.abs(value) < F.lit(9.0e15)), value.cast("long"))


def round_half_even(c: Column | str, places: int) -> Column:
    """``rint(x * 10**p) / 10**p`` in double arithmetic (halves to even on the
    product as computed), which is how the exports' numbers are rounded."""
    scale = float(10**places)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def parse_iso_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` to a timestamp without zone;
    any other text (or an impossible date) is null."""
    text = as_col(c).cast("string")
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a timestamp without zone."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (timestamps without zone), floored:
    +2 hours is 0, -2 hours is -1. Computed from calendar days and time of
    day, so the session time zone never enters."""
    a, b = as_col(start), as_col(end)
    micros = F.datediff(F.to_date(b), F.to_date(a)).cast("long") * MICROS_PER_DAY + (_micros_of_day(b) - _micros_of_day(a))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def right_closed_bins(
    c: Column | str,
    edges: Sequence[float],
    labels: Sequence[str],
    include_lowest: bool = False,
) -> Column:
    """Label a value by right-closed bins ``(edges[i], edges[i+1]]``.

    With ``include_lowest`` the first bin also holds its left edge. Values
    outside every bin, and nulls, get a null label.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    x = as_col(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        lower_ok = (x >= F.lit(lo)) if (i == 0 and include_lowest) else (x > F.lit(lo))
        cond = lower_ok & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Age bands of the healthcare charts: (0,20], (20,40], (40,60], (60,80], (80,200].
AGE_BAND_EDGES = (0, 20, 40, 60, 80, 200)
AGE_BAND_LABELS = ("0-20", "21-40", "41-60", "61-80", "81+")

# Funding categories in million USD: [0,1], (1,5], (5,20], (20,100].
FUNDING_EDGES = (0, 1, 5, 20, 100)
FUNDING_LABELS = ("Low", "Medium", "High", "Very High")

# Impact categories of a 0..1 score: [0,0.3], (0.3,0.5], (0.5,0.7], (0.7,1].
IMPACT_EDGES = (0, 0.3, 0.5, 0.7, 1)
IMPACT_LABELS = ("Low Impact", "Medium Impact", "High Impact", "Very High Impact")


def age_band(c: Column | str) -> Column:
    return right_closed_bins(c, AGE_BAND_EDGES, AGE_BAND_LABELS)


def funding_category(c: Column | str) -> Column:
    return right_closed_bins(c, FUNDING_EDGES, FUNDING_LABELS, include_lowest=True)


def impact_category(c: Column | str) -> Column:
    return right_closed_bins(c, IMPACT_EDGES, IMPACT_LABELS, include_lowest=True)
