"""Strict integer parsing of text columns.

Log values such as gift gold arrive as text. A value counts as an integer
only when it is an optional ``+`` or ``-`` followed by ASCII digits and fits
in a signed 32-bit integer, which is what ``Integer.parseInt`` accepts.
Spark's own cast is more lenient (it trims spaces and accepts decimals), so a
regular-expression guard runs first and ``try_cast`` does the range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits to the very end of the text (\z, not $,
# so a trailing newline does not slip through).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS_ONLY = r"^[0-9]+\z"


def int32_or_null(text: Column) -> Column:
    """The 32-bit value of ``text``, or null when it is not a strict integer."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def require_int32(text: Column, what: str = "value") -> Column:
    """Like :func:`int32_or_null`, but a bad value fails the job."""
    parsed = int32_or_null(text)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"not a 32-bit integer {what}: "), F.coalesce(text, F.lit("null"))))
    ).cast("int")


def digits_to_long(text: Column) -> Column:
    """ASCII digits only (no sign) as a 64-bit number, else null."""
    return F.when(text.rlike(DIGITS_ONLY), text.try_cast("bigint"))


# Epoch seconds that count as a known time: up to the year 5138.
END_OF_TIME = 100_000_000_000


def known_seconds(seconds: Column) -> Column:
    """Epoch seconds from 0 to below ``END_OF_TIME``, else null."""
    return F.when((seconds >= 0) & (seconds < END_OF_TIME), seconds)
