"""Splits and bounded samples that depend on ids alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """CRC-32 of the id's text modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, in an order that looks random but never changes."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(limit)
