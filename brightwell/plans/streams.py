"""Streaming jobs run over the input tables as a bounded stream.

Each job streams a table file with ``availableNow``, so it drains the input
and stops; its checkpoint and outputs live in fresh folders below the shared
work folder. Run against a landing folder with the same checkpoint, the same
functions in ``brightwell.streaming`` pick up new files incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwell import workspace
from brightwell.streaming import cells as stream_cells
from brightwell.streaming import gifts as stream_gifts
from brightwell.streaming import words as stream_words


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    base = workspace.new_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_gift_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed gift table built by streaming the gift log."""
    out, checkpoint = _folders(spark, "stream_gift_ingest")
    stream_gifts.ingest(spark, workspace.table_path(root, "gift_events"), out, checkpoint)
    table, _quarantine = stream_gifts.ingested_tables(spark, out)
    return table


def stream_gift_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The typed gift table built by streaming, each distinct record once."""
    out, checkpoint = _folders(spark, "stream_gift_dedup")
    stream_gifts.ingest(spark, workspace.table_path(root, "gift_events"), out, checkpoint, dedup=True)
    table, _quarantine = stream_gifts.ingested_tables(spark, out)
    return table


def stream_area_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The current per-area top-four report kept by the stream."""
    out, checkpoint = _folders(spark, "stream_area_leaderboard")
    broadcasts = stream_gifts.static_broadcasts(spark, workspace.table_path(root, "broadcasts"))
    stream_gifts.leaderboard(spark, workspace.table_path(root, "gift_events"), broadcasts, out, checkpoint)
    return stream_gifts.current_leaderboard(spark, out)


def stream_broadcast_gold_windows(spark: SparkSession, root: str) -> DataFrame:
    """Gold per broadcast in ten-minute event-time windows from the stream."""
    base = workspace.new_dir(spark, "stream_gold_windows")
    out, quarantine, checkpoint = f"{base}/out", f"{base}/quarantine", f"{base}/checkpoint"
    stream_gifts.gold_windows(spark, workspace.table_path(root, "gift_events"), out, quarantine, checkpoint)
    return stream_gifts.all_windows(spark, out)


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The current word counts kept by streaming the text lines."""
    out, checkpoint = _folders(spark, "stream_word_count")
    stream_words.word_counts(spark, workspace.table_path(root, "word_lines"), out, checkpoint)
    return stream_words.current_counts(spark, out)


def stream_cell_edits_apply(spark: SparkSession, root: str) -> DataFrame:
    """The cell table kept by streaming the edit log."""
    folder, checkpoint = _folders(spark, "stream_cell_edits")
    caps = spark.read.parquet(workspace.table_path(root, "family_caps"))
    stream_cells.apply_stream(spark, workspace.table_path(root, "cell_edits"), caps, folder, checkpoint)
    return stream_cells.current_table(spark, folder)


_GOLD_SQL = "CASE WHEN regexp_full_match(gold, '[+-]?[0-9]+') THEN try_cast(gold AS INTEGER) END"

STREAM_GIFT_DEDUP_SQL = f"""
SELECT uid, vid, good_id, {_GOLD_SQL} AS gold, to_timestamp(timestamp) AS event_time, type, recv_ts
FROM (SELECT DISTINCT * FROM gift_events) WHERE ({_GOLD_SQL}) IS NOT NULL
"""

STREAM_BROADCAST_GOLD_WINDOWS_SQL = f"""
SELECT vid, to_timestamp(floor(timestamp / 600) * 600) AS window_start,
       to_timestamp(floor(timestamp / 600) * 600 + 600) AS window_end,
       CAST(sum(gold) AS BIGINT) AS gold_sum, count(*) AS gifts
FROM (SELECT vid, {_GOLD_SQL} AS gold, timestamp, recv_ts FROM gift_events)
WHERE gold IS NOT NULL AND vid IS NOT NULL AND timestamp IS NOT NULL
  AND recv_ts <= to_timestamp(timestamp) + INTERVAL 30 MINUTE
GROUP BY ALL
"""
