"""Text column functions with the semantics of plain Java string handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(delimiter: str) -> str:
    """A Java regular expression that matches ``delimiter`` literally."""
    return "\\Q" + delimiter + "\\E"


def split_fields(text: Column, delimiter: str) -> Column:
    """Split like ``String.split(delimiter)``.

    The text is cut at every occurrence of the delimiter, then empty fields
    at the end are dropped; leading and inner empty fields stay. ``''`` gives
    ``['']`` and a text made only of delimiters gives ``[]``. Spark's
    ``split`` keeps trailing empty fields, so they are stripped first.
    """
    pattern = _quoted(delimiter)
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return F.when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1)
    )


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as ``String.length()`` counts it.

    A character beyond U+FFFF counts 2; Spark's ``length`` counts it 1.
    """
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def valid_utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def pair_text(key: Column, value: Column) -> Column:
    """Render a pair as ``(key,value)``; a null side renders as ``null``."""
    return F.concat(
        F.lit("("),
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit(","),
        F.coalesce(value.cast("string"), F.lit("null")),
        F.lit(")"),
    )
