"""Catalog tables: create, insert, save, append, scan and drop.

These work with or without Hive support. Comma-delimited text tables use
Spark's CSV data source, which quotes a value that contains a comma so that
later columns do not shift.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell.sources import fs
from brightwell.sources.sinks import CSV_OPTIONS

CAP_PREFIX = "cells.max_versions."


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_text_table(spark: SparkSession, name: str, columns_ddl: str) -> None:
    """Create a comma-delimited text table unless it exists (rows are kept)."""
    options = ", ".join(f"{k} '{v}'" for k, v in CSV_OPTIONS.items()).replace("\\", "\\\\")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns_ddl}) USING csv OPTIONS (sep ',', {options})")


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert rows matching columns by position; the definition is kept."""
    df.write.insertInto(name, overwrite=overwrite)


def save_overwrite(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create the table from ``df``, or replace both its schema and rows."""
    df.write.mode("overwrite").format(fmt).saveAsTable(name)


def table_format(spark: SparkSession, name: str) -> str:
    """The data source of an existing table (``parquet``, ``csv``, ...)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Provider":
            return r["data_type"]
    raise ValueError(f"no provider recorded for {name}")


def save_append(df: DataFrame, name: str) -> None:
    """Append matching columns by name, in the table's own format.

    A frame whose column set differs from the table's is rejected before
    anything is written.
    """
    target = {f.name.lower() for f in df.sparkSession.table(name).schema.fields}
    given = {c.lower() for c in df.columns}
    if target != given:
        raise ValueError(f"columns {sorted(given)} do not match table {name} columns {sorted(target)}")
    df.write.mode("append").format(table_format(df.sparkSession, name)).saveAsTable(name)


def replace_partitions(df: DataFrame, name: str, by: str, within: Column | None = None) -> None:
    """Replace the partitions of a table that ``df`` has rows for; the others stay.

    The table is created if it does not exist. ``within`` tells which partitions
    ``df`` covers: those of them that it has no rows for are emptied.
    """
    spark = df.sparkSession
    rows = df.select(*[c for c in df.columns if c != by], by).hint("rebalance", by)
    if not spark.catalog.tableExists(name):
        rows.write.format("parquet").partitionBy(by).saveAsTable(name)
        return
    covered = set() if within is None else {r[0] for r in spark.table(name).where(within).select(by).distinct().collect()}
    with _only_given_partitions(spark):
        rows.write.insertInto(name, overwrite=True)
    stale = covered - {r[0] for r in df.select(by).distinct().collect()} if covered else covered
    for value in stale:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in rows.schema if f.name != by)
        spark.sql(f"INSERT OVERWRITE {_quote(name)} PARTITION ({by} = :value) SELECT {nothing} WHERE false", args={"value": value})


@contextmanager
def _only_given_partitions(spark: SparkSession) -> Iterator[None]:
    """Overwriting a table replaces only the partitions that the new rows belong to."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def insert_values(spark: SparkSession, name: str, row: dict) -> None:
    """Append one literal row through SQL, values passed as parameters."""
    placeholders = ", ".join(f":{k}" for k in row)
    spark.sql(f"INSERT INTO {_quote(name)} VALUES ({placeholders})", args=row)


def create_cell_table(spark: SparkSession, name: str, caps: DataFrame) -> None:
    """Declare an empty cell table with each family's cap as a table property.

    ``caps`` holds the family declarations (a few rows by nature).
    """
    declared = caps.select("family", "max_versions").collect()
    props = ", ".join(f"'{CAP_PREFIX}{r['family']}' = '{int(r['max_versions'])}'" for r in declared)
    spark.sql(
        f"CREATE TABLE {_quote(name)} (row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING) "
        f"USING parquet TBLPROPERTIES ({props})"
    )


def set_cell_table_caps(spark: SparkSession, name: str, caps: DataFrame) -> None:
    """Record new family caps with an existing cell table (its rows are untouched).

    Apply :func:`brightwell.operators.cells.trim_to_caps` to the rows when a
    cap shrinks.
    """
    declared = caps.select("family", "max_versions").collect()
    props = ", ".join(f"'{CAP_PREFIX}{r['family']}' = '{int(r['max_versions'])}'" for r in declared)
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({props})")


def cell_table_caps(spark: SparkSession, name: str) -> DataFrame:
    """The family caps recorded with a cell table: ``family, max_versions``."""
    props = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}")
    return props.where(F.col("key").startswith(CAP_PREFIX)).select(
        F.substring(F.col("key"), len(CAP_PREFIX) + 1, 1 << 20).alias("family"),
        F.col("value").cast("int").alias("max_versions"),
    )


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"no location recorded for {name}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a managed table; Spark removes its data files too."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    return fs.exists(spark, path)
