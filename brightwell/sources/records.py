"""Conversions between plain records and DataFrames.

A record type is a dataclass; its fields, in declaration order, give the
table schema. These conversions pass each row through Python on the
executors, so use them at the edges of a pipeline, not in its hot path.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SPARK_TYPES = {
    str: T.StringType(),
    int: T.IntegerType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
    bytes: T.BinaryType(),
}


def _field_type(annotation) -> T.DataType:
    args = [a for a in typing.get_args(annotation) if a is not type(None)]
    base = args[0] if args else annotation
    if base not in _SPARK_TYPES:
        raise TypeError(f"no Spark type for {annotation!r}")
    return _SPARK_TYPES[base]


def schema_of(record_type: type) -> T.StructType:
    """The nullable table schema of a dataclass, fields in declaration order."""
    hints = typing.get_type_hints(record_type)
    return T.StructType(
        [T.StructField(f.name, _field_type(hints[f.name]), True) for f in dataclasses.fields(record_type)]
    )


def tuples_to_frame(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """Give an RDD (or list) of tuples a declared schema."""
    return spark.createDataFrame(rows, schema)


def records_to_frame(spark: SparkSession, records, record_type: type) -> DataFrame:
    """A frame from an RDD of ``record_type`` instances."""
    names = [f.name for f in dataclasses.fields(record_type)]
    as_tuples = records.map(lambda r: tuple(getattr(r, n) for n in names)) if hasattr(records, "map") else [
        tuple(getattr(r, n) for n in names) for r in records
    ]
    return spark.createDataFrame(as_tuples, schema_of(record_type))


def record_by_position(record_type: type):
    """A function turning a row into ``record_type``, fields taken by position."""
    return lambda row: record_type(*row)


def record_by_name(record_type: type):
    """A function turning a row into ``record_type``, fields taken by name."""
    names = [f.name for f in dataclasses.fields(record_type)]
    return lambda row: record_type(**{n: row[n] for n in names})


def rows_by_position(df: DataFrame, record_type: type):
    """An RDD of ``record_type`` built from each row's fields by position."""
    return df.rdd.map(record_by_position(record_type))


def rows_by_name(df: DataFrame, record_type: type):
    """An RDD of ``record_type`` built from each row's fields by name."""
    return df.rdd.map(record_by_name(record_type))
