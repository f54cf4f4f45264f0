"""Caching, reusable checkpoints, side totals and per-row side effects."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from brightwell.sources import fs


ATTEMPT = "attempt-"


def served_from_cache(df: DataFrame) -> bool:
    """True when the physical plan of ``df`` reads an in-memory relation."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "InMemoryTableScan" in plan or "InMemoryRelation" in plan


def count_twice_cached(df: DataFrame) -> tuple[int, int, bool]:
    """Count ``df``, cache it, count again from the cache, then release it.

    Returns both counts and whether the second count read the cache.
    """
    cached = df.cache()
    try:
        first = cached.count()
        from_cache = served_from_cache(cached)
        second = cached.count()
    finally:
        cached.unpersist()
    return first, second, from_cache


def reusable_checkpoint(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once below ``folder`` and read from there.

    If an earlier run already completed a write there, it is reused and
    ``df`` is not evaluated again. Each attempt writes its own child folder
    (an unfinished one is ignored, never removed). The write goes through a
    disk-only persisted copy so a failed write does not re-read the source.
    ``folder`` should live on shared storage (see ``brightwell.workspace``).
    """
    spark = df.sparkSession
    done = fs.latest_completed(spark, folder, ATTEMPT)
    if done is not None:
        return spark.read.parquet(done)
    path = f"{folder.rstrip('/')}/{fs.new_version_name(ATTEMPT)}"
    persisted = df.persist(StorageLevel.DISK_ONLY)
    try:
        persisted.write.mode("errorifexists").parquet(path)
    finally:
        persisted.unpersist()
    return spark.read.parquet(path)


def count_with_side_total(df: DataFrame, value: Column, name: str = "side_total") -> tuple[int, int]:
    """Count rows and, in the same pass, total ``value`` (0 when nothing added).

    The total is an observed metric of the counting job, so it costs no
    second scan.
    """
    obs = Observation(name)
    rows = df.observe(obs, F.coalesce(F.sum(value.cast("bigint")), F.lit(0)).alias("total")).count()
    return rows, int(obs.get["total"])


def for_each_row(df: DataFrame, action: Callable[[object], None]) -> int:
    """Run ``action`` on every row where the data lives; return rows seen.

    Rows are counted with an accumulator updated inside the action. Spark
    applies each task's accumulator update of an action once, from the
    successful attempt only, so retried tasks do not count rows twice.
    """
    seen = df.sparkSession.sparkContext.accumulator(0)

    def run(rows: Iterable) -> None:
        n = 0
        for row in rows:
            action(row)
            n += 1
        seen.add(n)

    df.foreachPartition(run)
    return int(seen.value)
