"""Readers for the live-stream logs with declared schemas.

Declaring the schema skips the inference pass over the input and lets
Catalyst prune the scan to the columns a job reads. Parquet input keeps its
stored types; JSON-lines input is read with every field as text, so that
values such as ``"gold": "10"`` and ``"gold": 10`` both survive and are
validated by the job instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BROADCAST_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("vid", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("watch_num", T.LongType()),
        T.StructField("share_num", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

GIFT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType()),
        T.StructField("vid", T.StringType()),
        T.StructField("good_id", T.StringType()),
        T.StructField("gold", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]
)


def all_text(schema: T.StructType) -> T.StructType:
    """The same field names with every field as a nullable string."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_log(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a log in ``fmt`` with ``schema`` (all text for JSON lines)."""
    declared = all_text(schema) if fmt == "json" else schema
    return spark.read.schema(declared).format(fmt).load(path)


def read_broadcasts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The broadcast log with its declared schema."""
    return read_log(spark, path, BROADCAST_SCHEMA, fmt)


def read_gifts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The gift log with its declared schema."""
    return read_log(spark, path, GIFT_SCHEMA, fmt)
