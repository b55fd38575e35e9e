"""Numeric column expressions: guarded ratios, rounding and text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms that count as numbers when inferring a column's type.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Scaling first (``round(x * 10^p) / 10^p``) rounds the double's binary
    value, so 57 / 800 gives 0.0712, not the 0.0713 that decimal-text rounding
    would give.
    """
    scale = float(10**places)
    return F.round(_c(col) * F.lit(scale)) / F.lit(scale)


def ratio(num: Column | str, den: Column | str, on_zero: str = "null") -> Column:
    """``num / den``; a zero denominator gives NULL, or IEEE Infinity/NaN with ``on_zero='ieee'``."""
    n, d = _c(num), _c(den)
    if on_zero == "null":
        return F.try_divide(n, d)
    if on_zero == "ieee":
        nd, dd = n.cast("double"), d.cast("double")
        inf = F.lit(float("inf"))
        return (
            F.when(dd != 0, nd / dd)
            .when(nd > 0, inf)
            .when(nd < 0, -inf)
            .when(nd.isNotNull() & dd.isNotNull(), F.lit(float("nan")))
        )
    raise ValueError(f"on_zero must be 'null' or 'ieee', not {on_zero!r}")


def is_integer_text(text: Column | str) -> Column:
    """True when text is an optionally signed integer that fits in 64 bits."""
    t = _c(text)
    return t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column | str) -> Column:
    """True when text is a decimal number, with optional sign, fraction and exponent."""
    return _c(text).rlike(DECIMAL_TEXT)
