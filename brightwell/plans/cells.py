"""Cell-store jobs: apply the mutation log, read, delete, scan, import and
manage the table. Each takes ``(spark, root)``; ``root`` holds the
``cell_edits``, ``import_lines`` and ``family_caps`` tables.

Every new table state is written to a new folder (Parquet does not support
in-place deletes), and readers get it back from there.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.operators import cell_changes, cell_regions
from brightwell.operators import cells as c
from brightwell.sources import catalog, fs


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    edits = spark.read.parquet(workspace.table_path(root, "cell_edits"))
    caps = spark.read.parquet(workspace.table_path(root, "family_caps"))
    return edits, caps


def write_state(table: DataFrame, folder: str) -> DataFrame:
    """Write a cell-table state, sorted by key for range skipping; read it back."""
    c.key_sorted(table).write.mode("errorifexists").parquet(folder)
    return table.sparkSession.read.parquet(folder)


def apply_edit_log(spark: SparkSession, edits: DataFrame, caps: DataFrame) -> DataFrame:
    """Apply the edit log; write the new state and the quarantine; return the state."""
    table, rejected = c.apply_edits(edits, caps, by_row=True)
    rejected.write.parquet(workspace.new_dir(spark, "cell_quarantine"))
    return write_state(table, workspace.new_dir(spark, "cells"))


def cells_apply_edits(spark: SparkSession, root: str) -> DataFrame:
    """The cell table after applying the whole edit log (quarantine written beside it)."""
    edits, caps = _tables(spark, root)
    return apply_edit_log(spark, edits, caps)


def cells_put(spark: SparkSession, root: str) -> DataFrame:
    """Apply only the put edits; puts to undeclared families are rejected."""
    edits, caps = _tables(spark, root)
    return apply_edit_log(spark, edits.where(F.col("op") == c.PUT), caps)


def cells_retain_versions(spark: SparkSession, root: str) -> DataFrame:
    """The put history trimmed to each family's version cap."""
    edits, caps = _tables(spark, root)
    return c.retain_versions(edits, caps)


CELLS_RETAIN_VERSIONS_SQL = """
WITH p AS (
  SELECT e.row_key, e.family, e.qualifier, e.ts, e.value, e.batch_id, e.seq, f.max_versions
  FROM cell_edits e JOIN family_caps f ON e.family = f.family WHERE e.op = 'put'),
v AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY batch_id DESC, seq DESC) AS k FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rk FROM v WHERE k = 1)
SELECT row_key, family, qualifier, ts, value FROM r WHERE rk <= max_versions
"""

CELLS_PUT_SQL = CELLS_RETAIN_VERSIONS_SQL

# Requested rows and columns of the read jobs.
GET_KEYS = ["u0", "u1", "u10", "u999999999999"]
GET_COLUMNS = [("info", "age"), ("level", "class")]
DELETE_KEYS = ["u0", "u5", "u404404404"]


# DuckDB: the edit log applied one edit at a time. Copies (same batch_id and
# seq) count once; a row's last delete_row wipes its earlier edits; then a
# recursive step applies each cell's edits in order to a list of versions,
# newest first, cut to the family's cap.
CELLS_APPLY_EDITS_SQL = """
WITH RECURSIVE
e0 AS (SELECT DISTINCT ON (batch_id, seq) * FROM cell_edits),
resets AS (SELECT row_key, max((batch_id, seq)) AS r FROM e0 WHERE op = 'delete_row' GROUP BY row_key),
ev AS (
  SELECT e.row_key, e.family, e.qualifier, e.ts, e.value, e.op, f.max_versions AS cap,
         row_number() OVER (PARTITION BY e.row_key, e.family, e.qualifier ORDER BY e.batch_id, e.seq) AS n
  FROM e0 e JOIN family_caps f ON e.family = f.family
  LEFT JOIN resets r ON r.row_key = e.row_key
  WHERE e.op IN ('put', 'delete') AND (r.r IS NULL OR (e.batch_id, e.seq) > r.r)),
st(row_key, family, qualifier, n, state) AS (
  SELECT DISTINCT row_key, family, qualifier, 0::BIGINT, []::STRUCT(ts BIGINT, value VARCHAR)[] FROM ev
  UNION ALL
  SELECT s.row_key, s.family, s.qualifier, s.n + 1,
    CASE WHEN e.op = 'put'
      THEN list_slice(list_reverse(list_sort(list_append(list_filter(s.state, lambda x: x.ts <> e.ts), {'ts': e.ts, 'value': e.value}))), 1, e.cap)
      ELSE list_slice(s.state, 2, e.cap) END
  FROM st s JOIN ev e ON e.row_key = s.row_key AND e.family = s.family AND e.qualifier IS NOT DISTINCT FROM s.qualifier AND e.n = s.n + 1),
final AS (SELECT row_key, family, qualifier, arg_max(state, n) AS state FROM st GROUP BY ALL)
SELECT row_key, family, qualifier, v.ts AS ts, v.value AS value FROM (SELECT row_key, family, qualifier, unnest(state) AS v FROM final)
"""


def _latest_sql(where: str) -> str:
    return f"""
SELECT row_key, family, qualifier, max(ts) AS ts, arg_max_null(value, ts) AS value
FROM ({CELLS_APPLY_EDITS_SQL}) WHERE {where} GROUP BY row_key, family, qualifier
"""


_GET_KEYS_SQL = ", ".join(f"'{k}'" for k in GET_KEYS)
_DELETE_KEYS_SQL = ", ".join(f"'{k}'" for k in DELETE_KEYS)
CELLS_GET_ROW_SQL = _latest_sql(f"row_key IN ({_GET_KEYS_SQL})")
CELLS_GET_COLUMNS_SQL = _latest_sql(
    f"row_key IN ({_GET_KEYS_SQL}) AND ((family = 'info' AND qualifier = 'age') OR (family = 'level' AND qualifier = 'class'))"
)
CELLS_GET_VALUE_SQL = f"""
SELECT row_key, arg_max_null(value, ts) AS value FROM ({CELLS_APPLY_EDITS_SQL})
WHERE family = 'info' AND qualifier = 'age' GROUP BY row_key
"""
CELLS_GET_VERSIONS_SQL = f"""
SELECT row_key, CAST(rn AS INTEGER) AS version, ts, value FROM (
  SELECT t.*, f.max_versions, row_number() OVER (PARTITION BY row_key ORDER BY ts DESC) AS rn
  FROM ({CELLS_APPLY_EDITS_SQL}) t JOIN family_caps f ON t.family = f.family
  WHERE t.family = 'info' AND t.qualifier = 'age')
WHERE rn <= least(2, max_versions)
"""
CELLS_DELETE_ROW_SQL = f"SELECT * FROM ({CELLS_APPLY_EDITS_SQL}) WHERE row_key NOT IN ({_DELETE_KEYS_SQL})"
CELLS_DELETE_LATEST_SQL = f"""
WITH t AS ({CELLS_APPLY_EDITS_SQL}),
d AS (SELECT row_key, family, qualifier, max(ts) AS ts FROM t WHERE family = 'info' AND qualifier = 'age' GROUP BY ALL)
SELECT t.* FROM t ANTI JOIN d USING (row_key, family, qualifier, ts)
"""
CELLS_RANGE_SCAN_SQL = _latest_sql("row_key >= 'u1' AND row_key < 'u2'")
CELLS_ROW_FILTER_SQL = _latest_sql("row_key >= 'u1' AND row_key < 'u5' AND row_key <= 'u3'")
CELLS_DROP_TABLE_SQL = f"SELECT count(*) AS cells_before, false AS exists_after FROM ({CELLS_APPLY_EDITS_SQL})"


def _state(spark: SparkSession, root: str, wanted: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The cell table that the edit log leaves, and the caps; nothing is written.

    Cells do not affect each other, so a job that reads a few rows or columns
    names them in ``wanted`` and only their edits are applied.
    """
    edits, caps = _tables(spark, root)
    return c.apply_edits(edits if wanted is None else edits.where(wanted), caps, by_row=wanted is None)[0], caps


def _edits_of(*columns: tuple[str, str]) -> Column:
    """Edits that can change one of these columns; a row delete changes all."""
    found = F.col("op") == c.DELETE_ROW
    for family, qualifier in columns:
        found = found | ((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return found


def cells_get_row(spark: SparkSession, root: str) -> DataFrame:
    """Latest cell of every column of the requested rows."""
    table, _ = _state(spark, root, F.col("row_key").isin(GET_KEYS))
    return c.get_rows(table, c.key_frame(spark, GET_KEYS))


def cells_get_columns(spark: SparkSession, root: str) -> DataFrame:
    """Latest cells of the requested rows, for the chosen columns only."""
    table, _ = _state(spark, root, F.col("row_key").isin(GET_KEYS) & _edits_of(*GET_COLUMNS))
    return c.get_columns(table, c.key_frame(spark, GET_KEYS), GET_COLUMNS)


def cells_get_value(spark: SparkSession, root: str) -> DataFrame:
    """Per row that has info:age, the value of its newest version."""
    table, _ = _state(spark, root, _edits_of(("info", "age")))
    return c.get_value(table, "info", "age")


def cells_get_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per row that has info:age, its two newest retained versions."""
    table, caps = _state(spark, root, _edits_of(("info", "age")))
    return c.get_versions(table, caps, "info", "age", 2)


def cells_delete_row(spark: SparkSession, root: str) -> DataFrame:
    """The table state with every cell of the given rows removed."""
    table, _ = _state(spark, root)
    remaining = c.delete_rows(table, c.key_frame(spark, DELETE_KEYS))
    return write_state(remaining, workspace.new_dir(spark, "cells"))


def cells_delete_latest(spark: SparkSession, root: str) -> DataFrame:
    """The table state with the newest info:age version removed in every row."""
    table, _ = _state(spark, root)
    return write_state(c.delete_latest(table, "info", "age"), workspace.new_dir(spark, "cells"))


def cells_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Latest cells of the rows with keys in [u1, u2) by bytes."""
    table, _ = _state(spark, root, (F.col("row_key") >= "u1") & (F.col("row_key") < "u2"))
    return c.scan(table, "u1", "u2")


def cells_row_filter(spark: SparkSession, root: str) -> DataFrame:
    """Latest cells of the rows in [u1, u5) whose key is also <= u3."""
    up_to = c.row_key_filter("<=", "u3")
    table, _ = _state(spark, root, (F.col("row_key") >= "u1") & (F.col("row_key") < "u5") & up_to)
    return c.scan(table, "u1", "u5", row_filter=up_to)


def cells_scan_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every retained version of the cells of rows with keys in [u1, u2) by bytes."""
    table, _ = _state(spark, root, (F.col("row_key") >= "u1") & (F.col("row_key") < "u2"))
    return c.scan_versions(table, "u1", "u2")


CELLS_SCAN_VERSIONS_SQL = f"SELECT * FROM ({CELLS_APPLY_EDITS_SQL}) WHERE row_key >= 'u1' AND row_key < 'u2'"


def cells_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What every write batch changed in the latest versions of cells."""
    edits, caps = _tables(spark, root)
    return cell_changes.change_feed(edits, caps)


def cells_export_table(spark: SparkSession, root: str) -> DataFrame:
    """The current cells as a catalog table with one row per row key and a map per family."""
    table, _ = _state(spark, root)
    name = workspace.unique_name("cell_rows")
    catalog.save_overwrite(c.family_maps(table, ["info", "level"]), name)
    return spark.table(name)


_FAMILY_MAP_SQL = """
coalesce(map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = '{0}')), MAP {{}}) AS {0}"""
CELLS_EXPORT_TABLE_SQL = f"""
SELECT row_key, {_FAMILY_MAP_SQL.format("info")}, {_FAMILY_MAP_SQL.format("level")}
FROM ({_latest_sql("qualifier IS NOT NULL")}) GROUP BY row_key
"""


def cells_rebalance_regions(spark: SparkSession, root: str) -> DataFrame:
    """The cell table rewritten in sixteen key ranges of nearly equal size; the list of these."""
    edits, caps = _tables(spark, root)
    return cell_regions.rebalance(apply_edit_log(spark, edits, caps), workspace.new_dir(spark, "cell_regions"))


CELLS_REBALANCE_REGIONS_SQL = f"""
WITH k AS (
  SELECT row_key, count(*) AS versions,
         sum(8 + strlen(row_key) + strlen(family) + coalesce(strlen(qualifier), 0) + coalesce(strlen(value), 0)) AS size
  FROM ({CELLS_APPLY_EDITS_SQL}) GROUP BY row_key),
b AS (SELECT *, coalesce(sum(size) OVER (ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(size) OVER () AS total FROM k)
SELECT CAST(16 * before // total AS INTEGER) AS region, min(row_key), max(row_key), count(*), sum(versions)::BIGINT, sum(size)::BIGINT
FROM b GROUP BY 1
"""


def _batch_ts() -> int:
    return int(time.time() * 1000)


def cells_import_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Import TSV lines, quarantine unknown families, merge into a new table."""
    lines = spark.read.parquet(workspace.table_path(root, "import_lines"))
    caps = spark.read.parquet(workspace.table_path(root, "family_caps"))
    cells, quarantine = c.import_cells(lines, caps, _batch_ts())
    quarantine.write.parquet(workspace.new_dir(spark, "import_quarantine"))
    table = c.merge_cells(None, cells, caps)
    return write_state(table, workspace.new_dir(spark, "cells")).select(*c.CELL_COLUMNS)


_IMPORT_FIELDS_SQL = """
WITH l AS (SELECT value AS line, regexp_replace(value, '(' || chr(9) || ')+$', '') AS s FROM import_lines),
f AS (SELECT CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS f FROM l)
SELECT f[1] AS row_key, f[2] AS family, f[3] AS qualifier, max(f[4]) AS value
FROM f WHERE len(f) = 4 AND f[2] IN (SELECT family FROM family_caps) GROUP BY ALL
"""
# The batch timestamp is chosen at run time, so the SQL leaves it out.
CELLS_IMPORT_TSV_SQL = f"SELECT row_key, family, qualifier, value FROM ({_IMPORT_FIELDS_SQL})"


def bulk_load(spark: SparkSession, lines: DataFrame, caps: DataFrame, folder: str, ts: int) -> DataFrame:
    """Parse import lines into key-range-partitioned, sorted cell files.

    Each run writes a new version below ``folder`` (quarantined lines go
    beside it) and the newest finished version is the output, so a re-run
    replaces the earlier output for every reader without deleting it.
    """
    cells, quarantine = c.import_cells(lines, caps, ts)
    version = fs.new_version_name(BULK_VERSION)
    quarantine.write.parquet(f"{folder}/quarantine-{version}")
    c.bulk_layout(cells).write.mode("errorifexists").parquet(f"{folder}/{version}")
    return read_bulk(spark, folder)


BULK_VERSION = "cells-"


def read_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished bulk-load output below ``folder``."""
    latest = fs.latest_completed(spark, folder, BULK_VERSION)
    if latest is None:
        raise FileNotFoundError(f"no finished bulk load below {folder}")
    return spark.read.parquet(latest).select(*c.CELL_COLUMNS)


def cells_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Import lines as key-range-partitioned, sorted cell files, read back."""
    lines = spark.read.parquet(workspace.table_path(root, "import_lines"))
    caps = spark.read.parquet(workspace.table_path(root, "family_caps"))
    return bulk_load(spark, lines, caps, workspace.new_dir(spark, "bulk_cells"), _batch_ts())


CELLS_BULK_LOAD_SQL = CELLS_IMPORT_TSV_SQL


def cells_create_table(spark: SparkSession, root: str) -> DataFrame:
    """Declare an empty cell table with its family caps; read the caps back."""
    caps = spark.read.parquet(workspace.table_path(root, "family_caps"))
    name = workspace.unique_name("cells")
    catalog.create_cell_table(spark, name, caps)
    return catalog.cell_table_caps(spark, name)


CELLS_CREATE_TABLE_SQL = "SELECT family, max_versions FROM family_caps"


def cells_drop_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the applied state as a catalog table, count it, then drop it."""
    table, _ = _state(spark, root)
    name = workspace.unique_name("cells")
    table.write.format("parquet").saveAsTable(name)
    before = spark.table(name).count()
    location = catalog.table_location(spark, name)
    catalog.drop_table(spark, name)
    gone = not spark.catalog.tableExists(name) and not catalog.path_exists(spark, location)
    return spark.createDataFrame([(before, not gone)], "cells_before bigint, exists_after boolean")


def cells_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Edits naming an undeclared family, as the edit-log merge sets them aside."""
    edits, caps = _tables(spark, root)
    _table, quarantine = c.apply_edits(edits, caps)
    return quarantine


CELLS_QUARANTINE_SQL = """
SELECT row_key, family, qualifier, ts, value, op, batch_id, seq FROM cell_edits
WHERE op <> 'delete_row' AND (family IS NULL OR family NOT IN (SELECT family FROM family_caps))
"""


def import_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed import lines naming an undeclared family."""
    lines = spark.read.parquet(workspace.table_path(root, "import_lines"))
    caps = spark.read.parquet(workspace.table_path(root, "family_caps"))
    _cells, quarantine = c.import_cells(lines, caps, _batch_ts())
    return quarantine


IMPORT_QUARANTINE_SQL = """
WITH l AS (SELECT value AS line, regexp_replace(value, '(' || chr(9) || ')+$', '') AS s FROM import_lines),
f AS (SELECT CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS f FROM l)
SELECT f[1] AS row_key, f[2] AS family, f[3] AS qualifier, f[4] AS value
FROM f WHERE len(f) = 4 AND (f[2] IS NULL OR f[2] NOT IN (SELECT family FROM family_caps))
"""
