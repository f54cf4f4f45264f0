"""Streaming jobs over the gift log: ingest, dedup, leaderboard and windows.

Every job keeps its progress in ``checkpoint`` and runs until the input
available at start is drained (``availableNow``); run it again with the same
checkpoint to pick up new input. Restarting after a stop neither loses nor
repeats rows: source offsets are checkpointed and every sink write is
idempotent per micro-batch (see ``brightwell.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell.functions import int32_or_null
from brightwell.operators import gifts as g
from brightwell.sources.logs import BROADCAST_SCHEMA, GIFT_SCHEMA
from brightwell.streaming import common

LATE_AFTER = "30 minutes"
WINDOW = "10 minutes"


def gift_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The gift log at ``path`` as a stream with the declared schema."""
    return common.reader(spark, GIFT_SCHEMA, max_files_per_trigger).parquet(common.stream_path(spark, path))


def ingest(
    spark: SparkSession,
    gifts_path: str,
    out: str,
    checkpoint: str,
    dedup: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream the gift log into a typed table and a quarantine.

    Each micro-batch is written once to ``out/batch=<id>/quality=...``; the
    gift table is the ``valid`` rows and the quarantine the rest. With
    ``dedup`` a record equal in all seven columns to one seen before (nulls
    equal) is dropped; the seen-set is streaming state with every distinct record.
    """
    stream = gift_stream(spark, gifts_path, max_files_per_trigger)
    if dedup:
        stream = stream.dropDuplicates(list(GIFT_SCHEMA.fieldNames()))

    def sink(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(g.staged_gifts(batch), out, batch_id, ["quality"])

    common.run_until_drained(
        lambda: stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def ingested_tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(gift table, quarantine) written by :func:`ingest`."""
    staged = common.read_batches(spark, out)
    return g.staged_valid(staged), g.staged_quarantine(staged)


def leaderboard(
    spark: SparkSession,
    gifts_path: str,
    broadcasts: DataFrame,
    out: str,
    checkpoint: str,
    n: int = 4,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the per-area top-``n`` report current as gifts arrive.

    The streaming state is the gold sum per broadcast ``vid`` (partially
    aggregated in every task, so a hot broadcast costs one row per task; no
    gift is dropped for arriving late). After each micro-batch the full set
    of per-vid sums joins the static broadcast table as a batch query, where
    adaptive execution picks the join and handles skew, and ranks into a new
    report snapshot at ``out/batch=<id>``; the newest snapshot is current.
    """
    valid = g.valid_gifts(gift_stream(spark, gifts_path, max_files_per_trigger)).where(F.col("vid").isNotNull())
    per_vid = valid.groupBy("vid").agg(F.sum(F.col("gold").cast("bigint")).alias("gold_sum"))
    dims = broadcasts.select("vid", "uid", "area")

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = batch.join(dims, "vid", "inner").groupBy("uid", "area").agg(F.sum("gold_sum").alias("gold_sum"))
        common.write_batch(g.area_report(sums, n).select("area", "top_n"), out, batch_id)

    common.run_until_drained(
        lambda: per_vid.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_leaderboard(spark: SparkSession, out: str) -> DataFrame:
    """The newest report snapshot written by :func:`leaderboard`."""
    return common.latest_batch(spark, out)


WINDOW_KEYS = ["vid", "window_start", "window_end"]
WINDOW_COLUMNS = [*WINDOW_KEYS, "gold_sum", "gifts"]
# What a batch writes: windows that are complete, those that still collect gifts,
# gifts that came after their window was complete, and how far the log has come.
KIND, FINAL, OPEN, MISSED, PROGRESS = "kind", "final", "open", "missed", "progress"


def _window_sums(batch: DataFrame) -> DataFrame:
    """Sums per vid and window of the batch's gifts that are valid and not late."""
    timed = g.valid_gifts(batch).withColumn("event_time", g.event_time(F.col("timestamp")))
    in_time = F.col("recv_ts") <= F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}")
    sums = timed.where(F.col("vid").isNotNull() & in_time).groupBy("vid", F.window("event_time", WINDOW).alias("w"))
    sums = sums.agg(F.sum(F.col("gold").cast("bigint")).alias("gold_sum"), F.count(F.lit(1)).alias("gifts"))
    return sums.select("vid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "gold_sum", "gifts")


def gold_windows(
    spark: SparkSession,
    gifts_path: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Sum valid gold per vid in ten-minute event-time windows; emit each one once.

    A gift is late, and left out, when it was received more than 30 minutes after
    its event time. So a window is complete when the log has come to 30 minutes
    past its end. Each micro-batch adds its gifts to the windows that the batch
    before left open, appends those that are complete now to the ``final`` ones,
    and hands on the rest: it costs what the new gifts and open windows cost.

    Logs arrive in the order of receipt. If one does not, gifts of windows that
    were complete already are kept apart as ``missed``. Gifts with invalid gold go
    to ``quarantine``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        before = common.latest_batch(session, out, before=batch_id)
        come_to = 0 if before is None else before.where(F.col(KIND) == PROGRESS).select(F.unix_micros("window_end")).first()[0]
        newest = max(come_to, batch.agg(F.max(F.unix_micros("recv_ts"))).first()[0] or 0)

        complete_at = F.unix_micros(F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER}"))
        sums = _window_sums(batch).withColumn("after", complete_at <= come_to)
        if before is not None:
            left_open = before.where(F.col(KIND) == OPEN).select(*WINDOW_COLUMNS, F.lit(False).alias("after"))
            sums = sums.unionByName(left_open).groupBy(*WINDOW_KEYS, "after").agg(*[F.sum(c).alias(c) for c in WINDOW_COLUMNS[3:]])
        kind = F.when(F.col("after"), MISSED).when(complete_at <= newest, FINAL).otherwise(OPEN)
        progress = session.range(1).select(F.timestamp_micros(F.lit(newest)).alias("window_end"), F.lit(PROGRESS).alias(KIND))
        windows = sums.select(*WINDOW_COLUMNS, kind.alias(KIND)).unionByName(progress, allowMissingColumns=True)
        common.write_batch(windows, out, batch_id, [KIND])
        common.write_batch(g.rejected_gifts(batch), quarantine, batch_id)
        batch.unpersist()

    stream = gift_stream(spark, gifts_path, max_files_per_trigger)
    common.run_until_drained(
        lambda: stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def final_windows(spark: SparkSession, out: str) -> DataFrame:
    """Complete windows, each as it was emitted."""
    return common.read_batches(spark, out).where(F.col(KIND) == FINAL).select(*WINDOW_COLUMNS)


def all_windows(spark: SparkSession, out: str) -> DataFrame:
    """Every window up to now: complete, still open, and with the gifts that came out of order."""
    done = common.read_batches(spark, out).where(F.col(KIND).isin(FINAL, MISSED)).select(*WINDOW_COLUMNS)
    still_open = common.latest_batch(spark, out).where(F.col(KIND) == OPEN).select(*WINDOW_COLUMNS)
    return done.unionByName(still_open).groupBy(*WINDOW_KEYS).agg(*[F.sum(c).alias(c) for c in WINDOW_COLUMNS[3:]])


def static_broadcasts(spark: SparkSession, path: str) -> DataFrame:
    """The broadcast table, read once, for joins with a stream."""
    return spark.read.schema(BROADCAST_SCHEMA).parquet(path)
