"""Partitioned reads from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(
    spark: SparkSession,
    url: str,
    query: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``query`` in ``num_partitions`` parallel range scans of ``column``.

    Without ``bounds`` the minimum and maximum of ``column`` are fetched
    first. Bounds only shape the ranges: the first range is open below
    (and takes NULLs) and the last is open above, so every row is read
    exactly once whatever the bounds are.
    """
    props = dict(properties or {})
    table = f"({query}) AS src"
    if bounds is None:
        row = spark.read.jdbc(url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) AS b", properties=props).first()
        lo, hi = (row[0], row[1]) if row is not None and row[0] is not None else (0, 0)
    else:
        lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def read_id_and_name(spark: SparkSession, url: str, table: str, num_partitions: int = 4, properties: dict[str, str] | None = None) -> DataFrame:
    """``id`` and ``name`` of a score table, split by ``id`` range."""
    return read_partitioned(spark, url, f"SELECT id, name FROM {table}", "id", num_partitions, properties).toDF("id", "name")
