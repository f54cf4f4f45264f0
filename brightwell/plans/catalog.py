"""Catalog-table jobs over the score rows: create a text table, insert with
overwrite, save (overwrite and append), insert literal values and scan.
Each takes ``(spark, root)``; ``root`` holds the ``scores`` table. Table
names are unique per run so repeated runs in one session do not collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwell import workspace
from brightwell.sources import catalog

SCORE_COLUMNS_DDL = "id INT, name STRING, sub STRING, score INT"
TEST_ROW = {"id": -1, "name": "tester", "sub": "math", "score": 88}


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(workspace.table_path(root, "scores"))


def create_score_table(spark: SparkSession, name: str) -> None:
    """The comma-delimited text score table, created unless it exists."""
    catalog.create_text_table(spark, name, SCORE_COLUMNS_DDL)


def score_table_create(spark: SparkSession, root: str) -> DataFrame:
    """Create the text table, fill it, and run the creation again.

    The second creation is a no-op that keeps the rows already written.
    """
    name = workspace.unique_name("student_score")
    create_score_table(spark, name)
    catalog.insert_into(_scores(spark, root), name)
    create_score_table(spark, name)
    return spark.table(name)


SCORE_TABLE_SQL = "SELECT id, name, sub, score FROM scores"


def score_insert_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the text table's rows twice; columns match by position."""
    name = workspace.unique_name("student_score")
    create_score_table(spark, name)
    rows = _scores(spark, root)
    catalog.insert_into(rows, name, overwrite=True)
    catalog.insert_into(rows, name, overwrite=True)
    return spark.table(name)


def score_save_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Save as a Parquet catalog table, replacing schema and rows."""
    name = workspace.unique_name("student_score_back")
    rows = _scores(spark, root)
    catalog.save_overwrite(rows.select("sub"), name)
    catalog.save_overwrite(rows, name)
    return spark.table(name)


def score_save_append(spark: SparkSession, root: str) -> DataFrame:
    """Save, then append the same rows with columns in reverse order."""
    name = workspace.unique_name("student_score_back")
    rows = _scores(spark, root)
    catalog.save_overwrite(rows, name)
    catalog.save_append(rows.select("score", "sub", "name", "id"), name)
    return spark.table(name)


SCORE_SAVE_APPEND_SQL = f"{SCORE_TABLE_SQL} UNION ALL {SCORE_TABLE_SQL}"


def score_insert_values(spark: SparkSession, root: str) -> DataFrame:
    """Save the score rows as a table, then append one literal row through SQL."""
    name = workspace.unique_name("student_score_back")
    catalog.save_overwrite(_scores(spark, root), name)
    catalog.insert_values(spark, name, TEST_ROW)
    return spark.table(name)


SCORE_INSERT_VALUES_SQL = f"{SCORE_TABLE_SQL} UNION ALL SELECT -1, 'tester', 'math', 88"


def score_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Save the score rows as a catalog table and read the whole table back."""
    name = workspace.unique_name("student_score_back")
    catalog.save_overwrite(_scores(spark, root), name)
    return spark.table(name)
