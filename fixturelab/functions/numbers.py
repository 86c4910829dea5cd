"""Exact numeric helpers: decimal text, whole-number counts and half-up rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Possessive repeats: text that does not fit is given up at once.
DECIMAL_PATTERN = r"^(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
WHOLE_PATTERN = r"^(?:[0-9]++(?:\.0*+)?|\.0++)\z"


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a plain decimal number (digits with at most one '.', at least one
    digit), false for other text, null for null."""
    return text.rlike(DECIMAL_PATTERN)


def whole_number(text: Column) -> Column:
    """Convert count text to a nullable bigint: '2' and '2.0' give 2; '1.5', 'x' and '' give null."""
    whole = F.substring_index(text, ".", 1)
    return F.when(text.rlike(WHOLE_PATTERN), F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("bigint")))


def price(text: Column) -> Column:
    """Decimal odds text as a double, or null when the text is not a plain decimal number."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def marked_price(text: Column) -> Column:
    """Decimal odds text as a double, -1 for text that is not a plain decimal number, null for null."""
    return F.when(text.isNotNull(), F.when(is_decimal_text(text), text.try_cast("double")).otherwise(-1.0))


def hundredths_half_up(numerator: Column, denominator: Column) -> Column:
    """Integer hundredths of ``numerator / denominator`` rounded half up, for non-negative
    integer inputs: ``floor((200 * n + d) / (2 * d))``.  Null when the denominator is 0 or null."""
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    return F.when(d > 0, F.floor((n * 200 + d) / (d * 2)).cast("bigint"))


def ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to 2 decimals, computed exactly in integers."""
    return hundredths_half_up(numerator, denominator) / F.lit(100.0)
