"""Numeric parsing of limit texts and value/limit arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from soilscreen.functions.text import strip

# A plain decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  No thousands separators, no words.  ``\\z`` is the
# very end; ``$`` would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double when, after stripping, it is one plain number; otherwise null.

    ``try_cast`` alone would also accept forms such as ``1d`` or ``0x1p3``, so the
    text is checked against :data:`NUMBER_PATTERN` first.
    """
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as a missing value, so comparisons with it are unknown rather than true."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_limit(c: Column | str) -> Column:
    """Limit text to ``struct<guideline_min double, guideline_max double>``.

    A text holding '-' is a range and must split into exactly two numbers
    (bounds are never reordered); any other text must be one number, which is
    the maximum.  Everything else, null included, gives two null bounds.
    """
    s = strip(c)
    parts = F.split(s, "-", -1)
    is_range = s.contains("-")
    lo = parse_number(F.get(parts, 0))
    hi = parse_number(F.get(parts, 1))
    range_ok = (F.size(parts) == 2) & lo.isNotNull() & hi.isNotNull()
    gmin = F.when(is_range & range_ok, lo)
    gmax = F.when(is_range, F.when(range_ok, hi)).otherwise(parse_number(s))
    return F.struct(gmin.alias("guideline_min"), gmax.alias("guideline_max"))


def single_limit(c: Column | str) -> Column:
    """Limit text as one number (ranges and other text give null)."""
    return parse_number(c)


def ratio(value: Column | str, limit: Column | str) -> Column:
    """value / limit; a zero limit gives +-infinity by the sign of the value, null for 0/0."""
    v, g = nan_to_null(value), _col(limit)
    return (
        F.when(v.isNull() | g.isNull(), F.lit(None).cast("double"))
        .when(g == 0, F.when(v > 0, F.lit(POS_INF)).when(v < 0, F.lit(NEG_INF)))
        .otherwise(v / g)
    )


def round2(c: Column | str) -> Column:
    """Round to two decimals with halves to even on the scaled value: rint(x*100)/100."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(POS_INF)), c).otherwise(F.rint(c * 100) / 100)
