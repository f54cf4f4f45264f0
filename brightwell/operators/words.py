"""Tokens, word counts and line lengths over text lines.

Tokens come from :func:`brightwell.functions.split_fields`, so a line splits
like ``String.split``: trailing empty fields drop, leading and inner ones
stay, and ``''`` is one empty token. Counting uses partial aggregation, so a
very frequent word (such as "the") is summed inside each map task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwell.functions import split_fields, utf16_length


def tokens(lines: DataFrame, delimiter: str = " ", col: str = "value", out: str = "word") -> DataFrame:
    """One row per token of every line, duplicates and empty tokens kept."""
    return lines.select(F.explode(split_fields(F.col(col), delimiter)).alias(out))


def word_count(lines: DataFrame, delimiter: str = " ", col: str = "value") -> DataFrame:
    """``word`` and ``count`` per distinct token."""
    return tokens(lines, delimiter, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_lengths(lines: DataFrame, col: str = "value") -> DataFrame:
    """Each line with its length in UTF-16 code units."""
    return lines.select(F.col(col).alias("value"), utf16_length(F.col(col)).alias("length"))


def total_line_length(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: the summed UTF-16 length of all lines (null when empty)."""
    return lines.agg(F.sum(utf16_length(F.col(col)).cast("bigint")).alias("total"))


def split_lines(lines: DataFrame, delimiter: str = "\t", col: str = "value") -> DataFrame:
    """Each line with its array of fields."""
    return lines.select(F.col(col).alias("value"), split_fields(F.col(col), delimiter).alias("fields"))
