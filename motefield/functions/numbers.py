"""Numeric parsing for raw sensor values.

Spark's casts accept input that is invalid in the feed (``1d``, ``0x1p3``, tabs), so strings are regex-validated first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r" *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_NON_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"
_COMPARISON_DECIMALS = 6


def is_finite_number(text: Column) -> Column:
    """Check whether the text is a finite decimal, allowing a sign, exponent and surrounding spaces. Never null."""
    return (
        text.isNotNull()
        & text.rlike(rf"\A{_DECIMAL}\z")
        & (F.abs(text.try_cast("double")) < math.inf)
    )


def finite_number(text: Column) -> Column:
    """Parse the text as a double, returning null unless it is a finite number."""
    return F.when(is_finite_number(text), text.try_cast("double"))


def try_parse_float(text: Column) -> Column:
    """Parse the text as a 32-bit float, accepting NaN and infinities. Return null if it is not numeric."""
    return F.when(
        text.rlike(rf"\A(?:{_DECIMAL}|{_NON_FINITE})\z"), text.try_cast("float")
    )


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so that floating-point summation order does not affect comparisons."""
    return F.round(value, _COMPARISON_DECIMALS)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)
