"""A versioned wide-column cell store over ordinary DataFrames.

A cell table has the columns ``row_key, family, qualifier, ts, value`` and is
unique on the first four. A cell is ``(row_key, family, qualifier)``; its
versions are told apart by ``ts``. Each family caps how many versions a cell
keeps (``family_caps``: ``family, max_versions``). Row keys compare as bytes,
which is Spark's default string order (``'u10' < 'u9'``).

Mutations arrive as an edit log (``op`` is ``put``, ``delete`` or
``delete_row``, ordered by ``(batch_id, seq)``; copies of an edit, equal in
``(batch_id, seq)``, take effect once). Applying edits one at a time
is sequential, so the job reduces the log first with set operations that
run on every cell in parallel:

1. A row's last ``delete_row`` wipes the row, so earlier edits of the row
   are dropped (one aggregate per row, joined back).
2. Within a run of consecutive puts to a cell, only the newest ``cap``
   distinct versions can survive, each with the value of its last put
   (trimmed versions never return). A run of deletes removes at most ``cap``
   versions, so longer runs are cut to ``cap``. Runs are found from counts
   per batch and ranked with a bounded window, so no task sorts the whole
   history of a busy cell or row.
3. What is left of a cell is applied in order, one edit at a time, by a task
   that holds only the cell's current versions.

Usual rows of a whole log need no reduction: one task takes a row's edits, drops
those before its last ``delete_row`` and applies the rest in order.

Reads use aggregates (``max`` of ``(ts, value)`` per cell) rather than
windows where they can, so a hot row is reduced in every map task.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brightwell.functions import split_fields

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
PUT, DELETE, DELETE_ROW = "put", "delete", "delete_row"

# Family declarations are schema, a handful of rows; above this many rows
# they are joined without a broadcast.
MAX_BROADCAST_FAMILIES = 10_000


def _cap_table(caps: DataFrame) -> tuple[DataFrame, int]:
    """(``family, cap`` to join, broadcast when proven small; the largest cap).

    One small aggregate gives both the row count that bounds the broadcast
    and the largest cap used as a literal ranking bound.
    """
    small = caps.select("family", F.col("max_versions").cast("int").alias("cap"))
    rows, top = small.agg(F.count(F.lit(1)), F.max("cap")).collect()[0]
    table = F.broadcast(small) if rows <= MAX_BROADCAST_FAMILIES else small
    return table, int(top or 0)


def _caps(caps: DataFrame) -> DataFrame:
    return _cap_table(caps)[0]


def split_known_families(edits: DataFrame, caps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edits with a declared family or a row delete, quarantined edits).

    Family names are case-sensitive. One outer join with the (broadcast)
    family declarations routes every edit; kept edits gain a ``cap`` column.
    """
    routed = edits.join(_caps(caps), "family", "left").select(*edits.columns, "cap")
    row_delete = F.col("op") == F.lit(DELETE_ROW)
    known = routed.where(row_delete | F.col("cap").isNotNull())
    unknown = routed.where(~row_delete & F.col("cap").isNull()).drop("cap")
    return known, unknown


def in_busy_row(edits: DataFrame) -> Column:
    """Whether an edit belongs to a busy row of this log.

    A task can take all edits of a row that is not busy, so these are dealt out by
    row once and need no other shuffle. A busy row has more than a quarter of the
    edits of an average shuffle partition, and its edits must be spread over tasks.

    Rows are counted by a hash with sixteen values for each shuffle partition, so there
    are few counts however many rows there are. Rows that share the hash of a busy row
    go with it.
    """
    partitions = int(edits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.pmod(F.hash("row_key"), F.lit(16 * partitions))
    counts = edits.groupBy(row_hash).count().collect()
    total = sum(n for _, n in counts)
    return row_hash.isin([h for h, n in counts if n * 4 * partitions > total])


def _order() -> Column:
    return F.struct(F.col("batch_id"), F.col("seq"))


def _row_delete() -> Column:
    return F.when(F.col("op") == DELETE_ROW, _order())


def _after_reset(edits: DataFrame) -> DataFrame:
    pending = F.col("_reset").isNull() | (_order() > F.col("_reset"))
    return edits.where(F.col("op").isin(PUT, DELETE) & pending).drop("_reset")


def _after_last_row_delete(edits: DataFrame, by_batch: bool = False) -> DataFrame:
    """Cell edits that come after their row's last ``delete_row``.

    With ``by_batch``, edits meet the row deletes by row and batch. That reads more to
    find the deletes, but no task has all edits of a busy row.
    """
    if by_batch:
        batches = edits.groupBy("row_key", "batch_id").agg(F.max(_row_delete()).alias("_reset"))
        resets = batches.withColumn("_reset", F.max("_reset").over(Window.partitionBy("row_key")))
        return _after_reset(edits.join(resets, ["row_key", "batch_id"], "left"))
    resets = edits.where(F.col("op") == DELETE_ROW).groupBy("row_key").agg(F.max(_order()).alias("_reset"))
    return _after_reset(edits.join(resets, "row_key", "left"))


def _after_last_row_delete_by_row(edits: DataFrame) -> DataFrame:
    """The same for rows whose edits one task can take.

    Edits without a row key or batch have no effect.
    """
    rows = edits.where(F.col("row_key").isNotNull() & F.col("batch_id").isNotNull()).repartition("row_key")
    return _after_reset(rows.withColumn("_reset", F.max(_row_delete()).over(Window.partitionBy("row_key"))))


def max_cap(caps: DataFrame) -> int:
    """The largest version cap of any family."""
    return _cap_table(caps)[1]


# A cell as non-null grouping keys: the family of a cell edit is always a
# declared one, and a null qualifier becomes ("", true), so plain equality
# joins and windows treat it as its own cell.
CELL_KEYS = ["row_key", "family", "_qk", "_qn"]


def with_cell_keys(edits: DataFrame) -> DataFrame:
    return (
        edits.withColumn("_del", (F.col("op") == DELETE).cast("int"))
        .withColumn("_qk", F.coalesce(F.col("qualifier"), F.lit("")))
        .withColumn("_qn", F.col("qualifier").isNull())
    )


def _run_counts(pending: DataFrame, log: DataFrame) -> DataFrame:
    """Each pending edit with ``_dels``/``_puts``: deletes/puts of its cell up to it.

    No task sorts a whole cell: per (cell, batch) counts are aggregated
    (partially, in every task), their running totals over a cell's batches
    give each batch's offset, and a window inside each (cell, batch) adds
    the in-batch part. Offsets come from the whole ``log``, so edits that a row
    delete wiped count too. That can only cut a run in two, which keeps a few
    more edits and changes no result.

    The explicit repartition lets adaptive execution split a hot row in the
    join before it, whose partitioning the windows would otherwise keep.
    """
    cell_edits = with_cell_keys(log.where(F.col("op").isin(PUT, DELETE)))
    per_batch = cell_edits.groupBy(*CELL_KEYS, "batch_id").agg(
        F.sum("_del").alias("_bd"), F.count(F.lit(1)).alias("_bn")
    )
    before = Window.partitionBy(*CELL_KEYS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_batch.select(
        *CELL_KEYS,
        "batch_id",
        F.coalesce(F.sum("_bd").over(before), F.lit(0)).alias("_d0"),
        F.coalesce(F.sum(F.col("_bn") - F.col("_bd")).over(before), F.lit(0)).alias("_p0"),
    )
    return (
        batch_run_counts(pending)
        .join(offsets, [*CELL_KEYS, "batch_id"], "inner")
        .withColumn("_dels", F.col("_d0") + F.col("_dels"))
        .withColumn("_puts", F.col("_p0") + F.col("_puts"))
        .drop("_d0", "_p0")
    )


def batch_run_counts(pending: DataFrame) -> DataFrame:
    """Each pending edit with the deletes/puts of its cell up to it in its own batch."""
    within = Window.partitionBy(*CELL_KEYS, "batch_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_cell_keys(pending)
        .repartition(*CELL_KEYS, "batch_id")
        .withColumn("_dels", F.sum("_del").over(within))
        .withColumn("_puts", F.sum(F.lit(1) - F.col("_del")).over(within))
    )


def runs_cut_to_cap(runs: DataFrame, keys: Sequence[str], max_cap: int) -> DataFrame:
    """Of each run of puts or deletes, the edits that can still matter.

    A put run is the puts between two deletes (same ``_dels``); only its
    ``cap`` newest distinct ts can survive, each with its last value. A
    delete run is the deletes between two puts (same ``_puts``); only its
    first ``cap`` deletes can remove anything. One rank window over
    (cell, kind, run) serves both, and its literal bound lets Spark keep
    just the top ranks inside every task before the shuffle, so a hot cell
    is reduced where its edits are. ``keys`` tell cells apart.
    """
    is_put = F.col("_del") == 0
    run = F.when(is_put, F.col("_dels")).otherwise(F.col("_puts"))
    # Puts rank by ts, newest first (equal ts share a rank); deletes by order.
    key1 = F.when(is_put, -F.col("ts")).otherwise(F.col("batch_id"))
    key2 = F.when(is_put, F.lit(0)).otherwise(F.col("seq"))
    keyed = runs.withColumn("_run", run).withColumn("_k1", key1).withColumn("_k2", key2)
    ranked = keyed.withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy(*keys, "_del", "_run").orderBy("_k1", "_k2"))
    ).where(F.col("_rank") <= F.lit(max_cap))
    capped = ranked.where(F.col("_rank") <= F.col("cap"))
    last_of_ts = Window.partitionBy(*keys, "_del", "_run", "ts").orderBy(
        F.col("batch_id").desc(), F.col("seq").desc()
    )
    return capped.withColumn("_last", F.row_number().over(last_of_ts)).where(~is_put | (F.col("_last") == 1))


def version_editor():
    """A function that applies a put or delete to a cell's versions, in place.

    ``times`` are the versions in order, ``values`` their values. Being a
    closure, it reaches Python workers that do not have this package.
    """

    def edit(times: list[int], values: dict, cap: int, op: str, ts: int, value: str | None) -> None:
        if op == PUT:
            if ts not in values:
                insort(times, ts)
            values[ts] = value
            if len(times) > cap:
                del values[times.pop(0)]
        elif times:
            del values[times.pop()]

    return edit


def _replay():
    """Task function: final versions of cells, from their edits sorted by cell and order.

    Copies of an edit follow each other and take effect once.
    """
    edit = version_editor()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, last, times, values = None, None, [], {}

        def versions() -> list[tuple]:
            return [(*cell, ts, values[ts]) for ts in times]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(CELL_COLUMNS)
            types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], CELL_COLUMNS)

        for batch in batches:
            rows = []
            for *key, cap, batch_id, seq, op, ts, value in zip(*(c.to_pylist() for c in batch.columns)):
                if key != cell:
                    rows += versions()
                    cell, last, times, values = key, None, [], {}
                if (batch_id, seq) == last:
                    continue
                last = (batch_id, seq)
                edit(times, values, cap, op, ts, value)
            yield as_batch(rows)
        yield as_batch(versions())

    return each


def apply_edits(
    edits: DataFrame,
    caps: DataFrame,
    base: DataFrame | None = None,
    by_row: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply an edit log in ``(batch_id, seq)`` order; return (table, quarantine).

    ``base`` is an existing cell table (already within its caps); its versions
    act as puts made before every edit. Edits naming an undeclared family go
    to the quarantine and have no effect.

    ``by_row`` is for whole logs: all but busy rows are shuffled once, by row. Finding
    the busy ones takes more scans of the log, which a selection of its edits does not
    repay.
    """
    log = edits.select("row_key", "family", "qualifier", "ts", "value", "op", "batch_id", "seq")
    if base is not None:
        min_long = -(1 << 63)
        # Versions of a cell differ in ts, which keeps them distinct edits.
        prior = base.select(
            *CELL_COLUMNS,
            F.lit(PUT).alias("op"),
            F.lit(min_long).cast("bigint").alias("batch_id"),
            F.col("ts").cast("bigint").alias("seq"),
        )
        log = prior.unionByName(log)
    known, quarantine = split_known_families(log, caps)
    busy = in_busy_row(log) if by_row else F.lit(True)
    spread = known.where(busy)
    kept = runs_cut_to_cap(_run_counts(_after_last_row_delete(spread, by_batch=by_row), spread), CELL_KEYS, max_cap(caps))
    columns = [*CELL, "cap", "batch_id", "seq", "op", "ts", "value"]
    events = kept.select(*columns).repartition(*CELL)
    if by_row:
        events = events.unionByName(_after_last_row_delete_by_row(known.where(~busy)).select(*columns))
    ordered = events.sortWithinPartitions(*CELL, "batch_id", "seq")
    table = ordered.mapInArrow(_replay(), CELL_SCHEMA)
    return table, quarantine


def retain_versions(puts: DataFrame, caps: DataFrame) -> DataFrame:
    """Trim a put history to each family's cap.

    Per cell and ts the last put (greatest ``(batch_id, seq)``) gives the
    value; per cell the ``cap`` largest ts remain. Puts naming an undeclared
    family are left out.
    """
    cap_table, max_cap = _cap_table(caps)
    known = puts.where(F.col("op") == PUT).join(cap_table, "family", "inner")
    per_version = known.groupBy(*CELL, "ts").agg(
        F.max(F.struct("batch_id", "seq", "value")).alias("_last"), F.first("cap").alias("cap")
    )
    newest = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    # The literal bound lets Spark keep the top versions inside every task
    # before the shuffle; the family's own cap then applies.
    return (
        per_version.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= F.lit(max_cap))
        .where(F.col("_rank") <= F.col("cap"))
        .select(*CELL, "ts", F.col("_last.value").alias("value"))
    )


def trim_to_caps(table: DataFrame, caps: DataFrame) -> DataFrame:
    """A cell table cut to each family's (possibly new) cap, newest kept."""
    newest = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    cap_table, max_cap = _cap_table(caps)
    return (
        table.join(cap_table, "family", "inner")
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") <= F.lit(max_cap))
        .where(F.col("_rank") <= F.col("cap"))
        .select(*CELL_COLUMNS)
    )


def latest(table: DataFrame) -> DataFrame:
    """The newest version of every cell (a partial aggregate per cell)."""
    return (
        table.groupBy(*CELL)
        .agg(F.max(F.struct("ts", "value")).alias("_v"))
        .select(*CELL, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value"))
    )


def key_frame(spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    """A broadcastable frame of requested row keys (its size is the list's)."""
    return F.broadcast(spark.createDataFrame([(k,) for k in keys], "row_key string"))


def get_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Latest cells of the requested rows; missing rows give nothing."""
    return latest(table.join(keys, "row_key", "left_semi"))


def get_columns(table: DataFrame, keys: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Latest cells of the requested rows, restricted to ``(family, qualifier)`` pairs."""
    wanted = F.lit(False)
    for family, qualifier in columns:
        wanted = wanted | ((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))
    return get_rows(table.where(wanted), keys)


def _column(table: DataFrame, family: str, qualifier: str) -> DataFrame:
    return table.where((F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier)))


def get_value(table: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Per row having the column: the value of its newest version."""
    return (
        _column(table, family, qualifier)
        .groupBy("row_key")
        .agg(F.max(F.struct("ts", "value")).alias("_v"))
        .select("row_key", F.col("_v.value").alias("value"))
    )


def get_versions(table: DataFrame, caps: DataFrame, family: str, qualifier: str, n: int) -> DataFrame:
    """Per row having the column: its ``min(n, cap)`` newest versions.

    ``version`` is 1 for the newest.
    """
    col = _column(table, family, qualifier).join(_caps(caps), "family", "inner")
    newest = Window.partitionBy("row_key").orderBy(F.col("ts").desc())
    return (
        col.withColumn("version", F.row_number().over(newest))
        .where(F.col("version") <= F.lit(n))
        .where(F.col("version") <= F.col("cap"))
        .select("row_key", F.col("version").cast("int").alias("version"), "ts", "value")
    )


def family_maps(table: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key: for each family, a map from qualifier to latest value.

    Cells without a qualifier are left out, and rows that have no others. A family
    without cells in a row gives an empty map; null values stay.
    """
    cells = latest(table.where(F.col("family").isin(list(families)) & F.col("qualifier").isNotNull()))
    entry = F.struct("qualifier", "value")
    maps = [F.map_from_entries(F.collect_list(F.when(F.col("family") == f, entry))).alias(f) for f in families]
    return cells.groupBy("row_key").agg(*maps)


def delete_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The table without any cell of the given rows."""
    return table.join(keys, "row_key", "left_anti")


def delete_latest(table: DataFrame, family: str, qualifier: str) -> DataFrame:
    """The table with the newest version of one column removed in every row."""
    newest = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    in_column = F.col("family").eqNullSafe(F.lit(family)) & F.col("qualifier").eqNullSafe(F.lit(qualifier))
    ranked = table.withColumn("_rank", F.row_number().over(newest))
    return ranked.where(~in_column | (F.col("_rank") > 1)).drop("_rank")


# Row-key comparisons a row filter can apply, by name.
ROW_KEY_COMPARISONS = {
    "<": lambda c, k: c < k,
    "<=": lambda c, k: c <= k,
    "=": lambda c, k: c == k,
    "!=": lambda c, k: c != k,
    ">=": lambda c, k: c >= k,
    ">": lambda c, k: c > k,
}


def row_key_filter(comparison: str, key: str) -> Column:
    """A bytewise comparison of ``row_key`` with ``key`` (``<``, ``<=``, ...)."""
    if comparison not in ROW_KEY_COMPARISONS:
        raise ValueError(f"unknown comparison {comparison!r}; use one of {sorted(ROW_KEY_COMPARISONS)}")
    return ROW_KEY_COMPARISONS[comparison](F.col("row_key"), F.lit(key))


def scan(
    table: DataFrame,
    start: str | None = None,
    stop: str | None = None,
    row_filter: Column | None = None,
) -> DataFrame:
    """Latest cells of rows with ``start <= row_key < stop`` (bytes).

    An omitted bound is open. ``row_filter`` is an extra predicate on
    ``row_key``, such as ``row_key_filter("<=", "u3")``. Key predicates run
    before the version reduction so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    if row_filter is not None:
        cond = cond & row_filter
    return latest(table.where(cond))


def scan_versions(
    table: DataFrame,
    start: str | None = None,
    stop: str | None = None,
    row_filter: Column | None = None,
) -> DataFrame:
    """Every retained version of the cells of rows in ``[start, stop)``.

    Same bounds and filter as :func:`scan`, without reducing to the latest
    version, so the key predicates go straight to the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    if row_filter is not None:
        cond = cond & row_filter
    return table.where(cond).select(*CELL_COLUMNS)


def parse_import_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines of exactly four tab-separated fields as cells (without ts).

    Trailing empty fields drop first, so an empty value drops the line and a
    trailing tab does not. Text is kept exactly.
    """
    fields = split_fields(F.col(col), "\t")
    return (
        lines.select(fields.alias("_f"))
        .where(F.size("_f") == 4)
        .select(
            F.col("_f")[0].alias("row_key"),
            F.col("_f")[1].alias("family"),
            F.col("_f")[2].alias("qualifier"),
            F.col("_f")[3].alias("value"),
        )
    )


def import_cells(lines: DataFrame, caps: DataFrame, ts: int) -> tuple[DataFrame, DataFrame]:
    """(imported cells at version ``ts``, quarantined lines of unknown family).

    Several lines for one cell leave the greatest value by bytes.
    """
    parsed = parse_import_lines(lines)
    c = _caps(caps).select("family")
    known = parsed.join(c, "family", "left_semi").select(*parsed.columns)
    unknown = parsed.join(c, "family", "left_anti").select(*parsed.columns)
    cells = known.groupBy(*CELL).agg(F.max("value").alias("value")).select(
        *CELL, F.lit(ts).cast("bigint").alias("ts"), "value"
    )
    return cells, unknown


def merge_cells(base: DataFrame | None, cells: DataFrame, caps: DataFrame) -> DataFrame:
    """Put ``cells`` (one version each, declared families) into a table.

    Into an empty table the cells are the new table as they are; into an
    existing one they are puts after every earlier version, trimmed to each
    family's cap.
    """
    if base is None:
        return cells.select(*CELL_COLUMNS)
    puts = cells.select(
        *CELL_COLUMNS,
        F.lit(PUT).alias("op"),
        F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(0).cast("bigint").alias("seq"),
    )
    table, _ = apply_edits(puts, caps, base=base)
    return table


def key_sorted(cells: DataFrame) -> DataFrame:
    """Cells sorted by key within each partition, keeping the partitioning.

    Parquet row groups written this way cover narrow key ranges, so range
    scans skip most of them, without the sampling pass (and recomputation
    of the input) that a global range partitioning costs.
    """
    return cells.sortWithinPartitions(*CELL, "ts")


def bulk_layout(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells range-partitioned by row key and sorted within each partition.

    Written as files, each file holds one contiguous row-key range in byte
    order, which lets readers skip files and row groups by key.
    """
    ranged = cells.repartitionByRange(partitions, "row_key") if partitions else cells.repartitionByRange("row_key")
    return ranged.sortWithinPartitions(*CELL, "ts")
