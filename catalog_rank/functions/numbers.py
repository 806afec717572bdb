"""Lenient readings of numeric and date text.

Raw exports hold numbers as text, and much of it is dirty. These readings never
raise, whatever the session's ANSI setting: text that does not have the expected
shape becomes null. A regular expression fixes the accepted shape first, because
a plain cast accepts more than we want (``'1d'`` as a double, for instance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_rank.functions.text import WHITE_SPACE_CLASS

_WS = WHITE_SPACE_CLASS + "*"

# Optional sign and digits, optionally a decimal point and dropped digits.
INTEGER_TEXT = f"^{_WS}([+-]?[0-9]+)(?:\\.[0-9]+)?{_WS}$"

# Decimal or scientific notation, or the words NaN and Infinity in either case.
# A decimal point needs digits after it.
DOUBLE_TEXT = (
    f"^{_WS}((?i:[+-]?(?:[0-9]+(?:\\.[0-9]+)?|\\.[0-9]+)(?:e[+-]?[0-9]+)?"
    f"|[+-]?infinity|nan)){_WS}$"
)

# Four leading ASCII digits of a date; the rest is not validated.
YEAR_TEXT = "^([0-9]{4})"

# A timestamp counts microseconds in 64 bits, which bounds the seconds it can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6


def lenient_long(c: Column) -> Column:
    """Text to a 64-bit integer: a trailing fraction is dropped, anything else is null."""
    return F.regexp_extract(c, INTEGER_TEXT, 1).try_cast("bigint")


def lenient_double(c: Column) -> Column:
    """Text to a double: decimal, scientific, NaN or Infinity; anything else is null."""
    return F.regexp_extract(c, DOUBLE_TEXT, 1).try_cast("double")


def extract_year(c: Column) -> Column:
    """Release year from the four leading digits of the date text, else null."""
    return F.regexp_extract(c, YEAR_TEXT, 1).try_cast("int")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Exact instant of whole epoch seconds, independent of the session time zone."""
    in_range = seconds.between(F.lit(-MAX_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))
