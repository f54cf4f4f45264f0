"""Text and JSON-lines readers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``).

    Lines end at ``\\n``; a carriage return right before it is removed, and
    one anywhere else stays part of the line. ``min_partitions`` asks for at
    least that many partitions (scans split by size on their own); it never
    changes the rows.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.regexp_replace(F.col("value"), "\r\\z", "").alias("value"))
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from the data; the schema is logged."""
    df = spark.read.json(path)
    log.info("inferred schema of %s:\n%s", path, df.schema.treeString())
    return df


def inferred_schema(df: DataFrame) -> str:
    """The schema of ``df`` as the indented tree ``printSchema`` shows."""
    return df.schema.treeString()
