"""What each write batch changed in the visible cells of the cell store.

A cell shows its latest version. The feed has one row per batch and cell whose
latest version differs after the batch, so that other systems can follow the
table without reading it again.

A batch's changes depend on all batches before it, so a cell's edits are replayed
in order, by a task that holds only the cell's current versions. Edits are dealt out
by row for that. Only busy rows are spread over tasks, and each of their batches is
reduced on its own first: edits before a row's last delete in the batch go, and runs
of puts or deletes are cut to the family's version cap. A row delete reaches a cell as
one event in the first batch that deletes the row after the cell was edited, so rows
that are deleted often do not multiply their cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brightwell.operators import cells as c

INSERT, UPDATE, DELETE = "insert", "update", "delete"
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("old_ts", T.LongType()),
        T.StructField("old_value", T.StringType()),
    ]
)


def _row_deletes(edits: DataFrame) -> DataFrame:
    """For every batch of a row: the row's last delete in it, and the first one in a later batch."""
    seq = F.when(F.col("op") == c.DELETE_ROW, F.col("seq"))
    batches = edits.groupBy("row_key", "batch_id").agg(F.min(seq).alias("_first"), F.max(seq).alias("_last"))
    first = F.when(F.col("_first").isNotNull(), F.struct("batch_id", F.col("_first").alias("seq")))
    later = Window.partitionBy("row_key").orderBy(F.col("batch_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return batches.select("row_key", "batch_id", "_last", F.min(first).over(later).alias("_wipe"))


def _pending(edits: DataFrame) -> DataFrame:
    """Cell edits that their own batch does not wipe, each with the next batch's row delete.

    For busy rows: edits meet the deletes by row and batch, so no task has all edits of a row.
    """
    cell_edits = edits.where(F.col("op").isin(c.PUT, c.DELETE))
    with_deletes = cell_edits.join(_row_deletes(edits), ["row_key", "batch_id"], "left")
    return with_deletes.where(F.col("_last").isNull() | (F.col("seq") > F.col("_last"))).drop("_last")


def _pending_by_row(edits: DataFrame) -> DataFrame:
    """The same as :func:`_pending`, for rows whose edits one task can take."""
    order = F.struct("batch_id", "seq")
    row_delete = (F.col("op") == c.DELETE_ROW) & F.col("row_key").isNotNull()
    latest_first = Window.partitionBy("row_key").orderBy(F.col("batch_id").desc(), F.col("seq").desc())
    next_delete = F.min(F.when(row_delete, order)).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    cell_edits = edits.repartition("row_key").withColumn("_wipe", next_delete).where(F.col("op").isin(c.PUT, c.DELETE))
    return cell_edits.where(F.col("_wipe").isNull() | (F.col("_wipe.batch_id") > F.col("batch_id")))


def _events(pending: DataFrame) -> DataFrame:
    """Each cell edit, and the row delete that reaches its cell next."""
    edit = F.struct("batch_id", "seq", "op", "ts", "value")
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("ts", "bigint"), ("value", "string"))]
    wipe = F.when(F.col("_wipe").isNotNull(), F.struct("_wipe.*", F.lit(c.DELETE_ROW).alias("op"), *nothing))
    return pending.select(*c.CELL, "cap", F.inline(F.array_compact(F.array(edit, wipe))))


def _replay_batches():
    """Task function: changes of cells, from their edits sorted by cell and order."""
    edit = c.version_editor()
    row_delete, names = c.DELETE_ROW, CHANGE_SCHEMA.fieldNames()
    kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.int64(), pa.string()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, last, times, values, before = None, (None, None), [], {}, None
        rows: list[tuple] = []

        def end_batch() -> tuple | None:
            """Note what the batch changed; return the version that shows now."""
            after = (times[-1], values[times[-1]]) if times else None
            if after != before:
                change = "insert" if before is None else "delete" if after is None else "update"
                rows.append((last[0], *cell, change, *(after or (None, None)), *(before or (None, None))))
            return after

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds)], names)

        for batch in batches:
            for *key, cap, batch_id, seq, op, ts, value in zip(*(v.to_pylist() for v in batch.columns)):
                if key != cell or batch_id != last[0]:
                    before = end_batch() if cell is not None else None
                    if key != cell:
                        cell, times, values, before = key, [], {}, None
                elif (batch_id, seq) == last:
                    continue
                last = (batch_id, seq)
                if op == row_delete:
                    times, values = [], {}
                else:
                    edit(times, values, cap, op, ts, value)
            yield taken()
        if cell is not None:
            end_batch()
        yield taken()

    return each


def change_feed(edits: DataFrame, caps: DataFrame) -> DataFrame:
    """One row per batch and cell whose latest version the batch changed.

    ``change`` is ``insert``, ``update`` or ``delete``; ``ts`` and ``value`` are the
    latest version after the batch, ``old_ts`` and ``old_value`` the one before.
    Applied in batch order to an empty table, the feed gives the latest cells of the
    table that the edits make. Edits of undeclared families have no effect, and
    what a batch changes and undoes again gives no row.
    """
    known, _ = c.split_known_families(edits, caps)
    busy = c.in_busy_row(edits)
    runs = c.batch_run_counts(_pending(known.where(busy)))
    kept = c.runs_cut_to_cap(runs, [*c.CELL_KEYS, "batch_id"], c.max_cap(caps))
    events = _events(_pending_by_row(known.where(~busy))).unionByName(_events(kept).repartition(*c.CELL))
    return events.sortWithinPartitions(*c.CELL, "batch_id", "seq").mapInArrow(_replay_batches(), CHANGE_SCHEMA)


def followed(feed: DataFrame) -> DataFrame:
    """The latest cells that a follower of the feed holds: each cell's last change, unless it is a delete."""
    state = F.max(F.struct("batch_id", "change", "ts", "value")).alias("_last")
    last = feed.groupBy(*c.CELL).agg(state).where(F.col("_last.change") != DELETE)
    return last.select(*c.CELL, "_last.ts", "_last.value")
