"""Tables that jobs write on the way, and whole runs from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """The session has these settings while this is open."""
    before = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def sliced(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes, one row at least."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for k in range(0, batch.num_rows, rows):
        yield batch.slice(k, rows)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the session's shared folder.

    This cuts the lineage: what follows reads files that outlive any executor.
    So Spark deletes what it shuffled on the way as soon as the table is there.
    """
    return _written(df, workspace.new_dir(df.sparkSession, label))


def _written(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, {_FREE_SHUFFLES: "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``written``, for tables that are deleted at the end of the block."""
    folder = workspace.new_dir(spark, "passing")
    try:
        yield lambda df, label: _written(df, f"{folder}/{label}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def dealt_out(df: DataFrame) -> DataFrame:
    """The same rows over all partitions, for a join with rows that share few keys.

    An aggregate leaves its rows placed by key. A join on that key would keep
    them so and hold each key of the other side in one task; joined with these
    rows, adaptive execution can split a hot key.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is among those of ``kept``; null matches null."""
    ids = kept.select(F.col(id_col).alias("__kept_id"))
    return docs.join(ids, docs[id_col].eqNullSafe(ids["__kept_id"]), "left_semi")


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each text's UTF-8 bytes, one at a time."""
    for value in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()):
        yield value.as_py()


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup key-sorted batches so that no run of equal keys is cut.

    The last run of a batch is held back until the next key begins, so memory
    is one batch plus one run.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(n, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = bool(held) and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns))
        starts = np.flatnonzero(new)
        if starts.size == 0:
            held.append(batch)
            continue
        last = int(starts[-1])
        done = [*held, batch.slice(0, last)]
        held = [batch.slice(last)]
        if sum(b.num_rows for b in done):
            yield pa.Table.from_batches(done)
    if held:
        yield pa.Table.from_batches(held)
