"""Shared pieces of the streaming jobs.

Output written from ``foreachBatch`` goes to a new attempt folder
``<folder>/batch=<id>/attempt=<time-random>``. A batch replayed after a crash
writes another attempt (a replay carries the same rows) and readers take
the newest finished attempt of each batch, so every batch counts exactly
once, together with the checkpointed source offsets, and nothing is ever
deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from brightwell.sources import fs

BATCH = "batch"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A landing folder is used as is. A single file (such as one Parquet
    table file) becomes a glob that matches exactly that file, because the
    file source lists folders.
    """
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataStreamReader:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH}={batch_id}"


ATTEMPT = "attempt="


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows as a new attempt of that batch; return the attempt's folder."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    path = f"{batch_folder(folder, batch_id)}/{fs.new_version_name(ATTEMPT)}"
    w.parquet(path)
    return path


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that were begun below ``folder``, newest first."""
    if not fs.exists(spark, folder):
        return []
    prefix = f"{BATCH}="
    return sorted((int(c[len(prefix) :]) for c in fs.children(spark, folder) if c.startswith(prefix)), reverse=True)


def finished_batches(spark: SparkSession, folder: str, after: int = -1) -> list[str]:
    """The newest finished attempt folder of every batch with an id above ``after``."""
    if not fs.exists(spark, folder):
        return []
    paths = []
    for child in fs.children(spark, folder):
        if child.startswith(f"{BATCH}=") and int(child.partition("=")[2]) > after:
            latest = fs.latest_completed(spark, f"{folder}/{child}", ATTEMPT)
            if latest is not None:
                paths.append(latest)
    return paths


def run_until_drained(start: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes all available input, and wait for it."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, folder: str, after: int = -1) -> DataFrame | None:
    """All batches written below ``folder`` (column ``batch`` added), or None.

    With ``after``, only batches with a greater id.
    """
    paths = finished_batches(spark, folder, after)
    if not paths:
        return None
    return spark.read.option("basePath", folder).parquet(*paths).drop("attempt")


def latest_finished(spark: SparkSession, folder: str, before: int | None = None) -> tuple[int, str] | None:
    """Id and folder of the newest finished batch below ``folder``.

    With ``before``, only batches with a smaller id count. Batch folders are
    visited from the highest id down until one is finished, so the cost does not
    grow with the stream's age.
    """
    for batch_id in _batch_ids(spark, folder):
        if before is None or batch_id < before:
            latest = fs.latest_completed(spark, batch_folder(folder, batch_id), ATTEMPT)
            if latest is not None:
                return batch_id, latest
    return None


def latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest finished batch below ``folder`` (a snapshot)."""
    found = latest_finished(spark, folder, before)
    return None if found is None else spark.read.parquet(found[1])


COMPACT_EVERY = 50


def write_changes(df: DataFrame, folder: str, keys: list[str], batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Write the rows that a micro-batch changed: for each key, its new state.

    Every so many batches, the current rows are written as a snapshot, so that
    readers need the newest snapshot and the few changes since.
    """
    write_batch(df, f"{folder}/changes", batch_id)
    if (batch_id + 1) % compact_every == 0:
        write_batch(current_rows(df.sparkSession, folder, keys), f"{folder}/snapshots", batch_id)


def current_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame | None:
    """Each key's newest row written by :func:`write_changes`."""
    snapshot = latest_finished(spark, f"{folder}/snapshots")
    since = -1 if snapshot is None else snapshot[0]
    changes = read_batches(spark, f"{folder}/changes", after=since)
    if snapshot is not None:
        before = spark.read.parquet(snapshot[1])
        if changes is None:
            return before
        changes = changes.unionByName(before.withColumn(BATCH, F.lit(since)))
    if changes is None:
        return None
    state = [c for c in changes.columns if c not in (*keys, BATCH)]
    newest = changes.groupBy(*keys).agg(F.max(F.struct(BATCH, *state)).alias("_newest"))
    return newest.select(*keys, *[f"_newest.{c}" for c in state])
