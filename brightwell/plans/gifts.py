"""Jobs over the live-stream logs: ingest, per-broadcast totals, joins and the
per-area top-streamer report. Each job takes ``(spark, root)`` where ``root``
holds the ``broadcasts``, ``gift_events`` and ``raw_log_lines`` tables.

The ``*_SQL`` constants state, in DuckDB SQL over the same tables, what a
job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.functions import pair_text
from brightwell.operators import broadcasts as bc
from brightwell.operators import gifts as g
from brightwell.operators import raw_logs as raw
from brightwell.operators import sketches
from brightwell.sources import sinks
from brightwell.sources.logs import read_broadcasts, read_gifts

# Gold as a strict 32-bit integer, else NULL (DuckDB).
_GOLD_SQL = "CASE WHEN regexp_full_match(gold, '[+-]?[0-9]+') THEN try_cast(gold AS INTEGER) END"
_VALID_GIFTS_SQL = f"SELECT uid, vid, good_id, {_GOLD_SQL} AS gold, timestamp, type, recv_ts FROM gift_events"


def _logs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    gifts = read_gifts(spark, workspace.table_path(root, "gift_events"))
    broadcasts = read_broadcasts(spark, workspace.table_path(root, "broadcasts"))
    return gifts, broadcasts


def ingest_gift_log(gifts: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the gift table and its quarantine in one pass over the log.

    Rows are written once, partitioned by ``quality``, to the new folder
    ``out_dir``; the gift table is the ``valid`` partition and the
    quarantine the other. Returns both, read back.
    """
    g.staged_gifts(gifts).write.mode("errorifexists").partitionBy("quality").parquet(out_dir)
    staged = gifts.sparkSession.read.parquet(out_dir)
    return g.staged_valid(staged), g.staged_quarantine(staged)


def gift_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed gift table; invalid gold goes to the quarantine partition."""
    gifts, _ = _logs(spark, root)
    table, _quarantine = ingest_gift_log(gifts, workspace.new_dir(spark, "gift_log"))
    return table


GIFT_LOG_LOAD_SQL = f"""
SELECT uid, vid, good_id, gold, to_timestamp(timestamp) AS event_time, type, recv_ts
FROM ({_VALID_GIFTS_SQL}) WHERE gold IS NOT NULL
"""


def gift_gold_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each gift's gold as written, as a 32-bit integer, and whether it is valid."""
    gifts, _ = _logs(spark, root)
    return g.parse_gold(gifts)


GIFT_GOLD_PARSE_SQL = f"""
SELECT gold, {_GOLD_SQL} AS gold_int, ({_GOLD_SQL}) IS NOT NULL AS valid FROM gift_events
"""


def gift_totals_per_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Valid gold sum and gift count per broadcast vid."""
    gifts, _ = _logs(spark, root)
    return g.gift_totals_per_broadcast(g.valid_gifts(gifts))


GIFT_TOTALS_PER_BROADCAST_SQL = f"""
SELECT vid, CAST(sum(gold) AS BIGINT) AS gold_sum, count(*) AS gifts
FROM ({_VALID_GIFTS_SQL}) WHERE gold IS NOT NULL AND vid IS NOT NULL GROUP BY vid
"""


def gift_broadcast_join(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid gift and broadcast row with the same vid."""
    gifts, broadcasts = _logs(spark, root)
    return g.gift_broadcast_pairs(g.valid_gifts(gifts), broadcasts)


GIFT_BROADCAST_JOIN_SQL = f"""
SELECT v.vid, b.uid AS streamer_uid, b.area, v.uid AS sender_uid, v.gold
FROM ({_VALID_GIFTS_SQL}) v JOIN broadcasts b ON v.vid = b.vid WHERE v.gold IS NOT NULL
"""


def broadcast_gold_preaggregated(spark: SparkSession, root: str) -> DataFrame:
    """Each broadcast row with its vid's valid gold, summed before the join."""
    gifts, broadcasts = _logs(spark, root)
    return g.broadcast_gold(g.valid_gifts(gifts), broadcasts)


BROADCAST_GOLD_PREAGGREGATED_SQL = f"""
SELECT b.vid, b.uid, b.area, t.gold_sum
FROM broadcasts b JOIN (
  SELECT vid, CAST(sum(gold) AS BIGINT) AS gold_sum FROM ({_VALID_GIFTS_SQL})
  WHERE gold IS NOT NULL GROUP BY vid) t ON b.vid = t.vid
"""


def streamer_gold_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Valid gold per (streamer uid, area), the input of the area report."""
    gifts, broadcasts = _logs(spark, root)
    return g.streamer_gold_by_area(g.valid_gifts(gifts), broadcasts).select("uid", "area", "gold_sum")


STREAMER_GOLD_BY_AREA_SQL = f"""
SELECT b.uid, b.area, CAST(sum(v.gold) AS BIGINT) AS gold_sum
FROM ({_VALID_GIFTS_SQL}) v JOIN broadcasts b ON v.vid = b.vid
WHERE v.gold IS NOT NULL GROUP BY b.uid, b.area
"""


def top_streamers_by_area(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The flagship report: set aside gifts with bad gold, rank, write.

    The report scans only ``vid`` and ``gold`` of the gift log. It and the
    rejected gifts are written, each to a folder of its own.
    """
    gifts, broadcasts = _logs(spark, root)
    g.rejected_gifts(gifts).write.parquet(workspace.new_dir(spark, "rejected_gifts"))
    report_dir = workspace.new_dir(spark, "area_report")
    g.top_streamers_by_area(g.valid_gifts(gifts.select("vid", "gold")), broadcasts, n).write.parquet(report_dir)
    return spark.read.parquet(report_dir)


def _top_n_sql(n: int, keys: str, day_expr: str | None) -> str:
    day_select = f"{day_expr} AS day, " if day_expr else ""
    day_filter = "AND v.timestamp IS NOT NULL" if day_expr else ""
    return f"""
WITH s AS (
  SELECT {day_select}b.uid, b.area, CAST(sum(v.gold) AS BIGINT) AS gold_sum
  FROM ({_VALID_GIFTS_SQL}) v JOIN broadcasts b ON v.vid = b.vid
  WHERE v.gold IS NOT NULL {day_filter} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY gold_sum DESC, uid ASC) AS rk FROM s)
SELECT {keys}, string_agg(uid || ':' || CAST(gold_sum AS VARCHAR), ',' ORDER BY rk) AS top_n
FROM r WHERE rk <= {n} GROUP BY {keys}
"""


TOP_STREAMERS_BY_AREA_SQL = _top_n_sql(4, "area", None)


def daily_top_streamers_by_area(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Per UTC day of the gift and area, the four best-earning streamers."""
    gifts, broadcasts = _logs(spark, root)
    return g.daily_top_streamers_by_area(g.valid_gifts(gifts), broadcasts, n)


DAILY_TOP_STREAMERS_BY_AREA_SQL = _top_n_sql(4, "day, area", "CAST(to_timestamp(v.timestamp) AT TIME ZONE 'UTC' AS DATE)")


def area_report_text_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the report as ``(area,top_n)`` lines and read them back."""
    gifts, broadcasts = _logs(spark, root)
    report = g.top_streamers_by_area(g.valid_gifts(gifts), broadcasts)
    out = workspace.new_dir(spark, "area_report_text")
    sinks.write_lines(pair_text(F.col("area"), F.col("top_n")), report, out)
    return sinks.read_lines(spark, out)


AREA_REPORT_TEXT_SINK_SQL = f"""
SELECT '(' || coalesce(area, 'null') || ',' || top_n || ')' AS line FROM ({TOP_STREAMERS_BY_AREA_SQL})
"""


def broadcast_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the broadcast log into a new vid-keyed table state.

    The merge is idempotent and order-free, so re-running it on its own
    output, or merging the log in batches, gives the same table.
    """
    _, log = _logs(spark, root)
    return upsert_broadcasts(spark, None, log, workspace.new_dir(spark, "broadcast_table"))


def upsert_broadcasts(spark: SparkSession, current: str | None, log: DataFrame, out: str) -> DataFrame:
    """Merge ``log`` into the table at ``current`` (or an empty one); write ``out``."""
    table = spark.read.parquet(current) if current else None
    bc.merge_broadcasts(table, log).write.parquet(out)
    return spark.read.parquet(out)


_DIGITS = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN try_cast({c} AS BIGINT) END"
BROADCAST_LOG_UPSERT_SQL = f"""
WITH t AS (
  SELECT vid, uid, area, status, {_DIGITS.format(c="start_time")} AS start_time,
         {_DIGITS.format(c="end_time")} AS end_time, watch_num, {_DIGITS.format(c="share_num")} AS share_num
  FROM broadcasts WHERE vid IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY vid ORDER BY end_time DESC NULLS LAST,
        watch_num DESC NULLS LAST, status DESC NULLS LAST, uid DESC NULLS LAST, area DESC NULLS LAST,
        start_time DESC NULLS LAST, share_num DESC NULLS LAST) AS rk FROM t)
SELECT vid, uid, area, status, start_time, end_time, watch_num, share_num FROM r WHERE rk = 1
"""


def ingest_raw_log(lines: DataFrame, out: str) -> DataFrame:
    """Classify raw lines and write them once, partitioned by ``kind``.

    The video table, gift table and quarantine are the three partitions
    (see :func:`raw_log_tables`). Returns every line with its kind.
    """
    raw.classified_lines(lines).write.partitionBy("kind").parquet(out)
    return lines.sparkSession.read.parquet(out)


def raw_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Route raw lines to video, gift and quarantine tables in one pass."""
    lines = spark.read.parquet(workspace.table_path(root, "raw_log_lines"))
    return ingest_raw_log(lines, workspace.new_dir(spark, "raw_log")).select("value", "kind")


def raw_log_tables(spark: SparkSession, ingested: str) -> dict[str, DataFrame]:
    """The video, gift and quarantine tables of a raw-log ingest folder."""
    staged = spark.read.parquet(ingested)
    return {
        "video": raw.video_records(staged),
        "gift": raw.gift_records(staged),
        "quarantine": raw.rejected_lines(staged),
    }


def raw_log_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level uid, vid, area, gold and type of raw lines that hold one JSON object."""
    lines = spark.read.parquet(workspace.table_path(root, "raw_log_lines"))
    return raw.log_fields(lines, ["uid", "vid", "area", "gold", "type"])


def approx_distinct_senders_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct gift senders per broadcast area (HLL sketches)."""
    gifts, broadcasts = _logs(spark, root)
    return sketches.distinct_per_group_via_vid(g.valid_gifts(gifts), broadcasts, "uid")


def approx_gold_quantiles_per_area(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of gift gold per area, at exact ranks.

    Gifts are counted per (vid, gold) before the join, so the hot broadcast
    becomes a few rows per map task and the join never sees raw gifts; the
    per-area counts of distinct gold values then give nearest-rank quantiles.
    """
    gifts, broadcasts = _logs(spark, root)
    per_vid = g.valid_gifts(gifts).where(F.col("vid").isNotNull()).groupBy("vid", "gold").agg(F.count(F.lit(1)).alias("n"))
    per_area = per_vid.join(broadcasts.select("vid", "area"), "vid", "inner").groupBy("area", "gold").agg(F.sum("n").alias("n"))
    q = sketches.weighted_quantiles(per_area, "area", "gold", "n", {"gold_p50": 0.5, "gold_p90": 0.9})
    return q.select("area", F.col("gold_p50").cast("bigint"), F.col("gold_p90").cast("bigint"))


APPROX_GOLD_QUANTILES_PER_AREA_SQL = f"""
WITH c AS (
  SELECT b.area, v.gold, count(*) AS n FROM ({_VALID_GIFTS_SQL}) v JOIN broadcasts b ON v.vid = b.vid
  WHERE v.gold IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY area ORDER BY gold) AS cum, sum(n) OVER (PARTITION BY area) AS total FROM c)
SELECT area,
  CAST(min(gold) FILTER (WHERE cum >= greatest(1, ceil(total * 0.5))) AS BIGINT) AS gold_p50,
  CAST(min(gold) FILTER (WHERE cum >= greatest(1, ceil(total * 0.9))) AS BIGINT) AS gold_p90
FROM w GROUP BY area
"""


def approx_heavy_broadcasts(spark: SparkSession, root: str, min_share: float = 0.0075) -> DataFrame:
    """Broadcasts that receive at least ``min_share`` of all gift rows.

    Any share between 0.5% and 1% separates the heavy (over 1%) from the
    light (under 0.5%); the counts behind it are exact.
    """
    gifts, _ = _logs(spark, root)
    return sketches.heavy_keys(gifts.select("vid"), "vid", min_share)


APPROX_HEAVY_BROADCASTS_SQL = """
SELECT vid FROM gift_events WHERE vid IS NOT NULL GROUP BY vid
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM gift_events WHERE vid IS NOT NULL)
"""


def gift_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Gifts the ingest rejected for invalid gold, with their original values."""
    gifts, _ = _logs(spark, root)
    _table, quarantine = ingest_gift_log(gifts, workspace.new_dir(spark, "gift_log"))
    return quarantine


GIFT_QUARANTINE_SQL = f"SELECT uid, vid, good_id, gold, timestamp, type, recv_ts FROM gift_events WHERE ({_GOLD_SQL}) IS NULL"


def _ingested_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    lines = spark.read.parquet(workspace.table_path(root, "raw_log_lines"))
    out = workspace.new_dir(spark, "raw_log")
    ingest_raw_log(lines, out)
    return raw_log_tables(spark, out)


def raw_log_video_records(spark: SparkSession, root: str) -> DataFrame:
    """The video table routed from raw log lines (broadcast-log columns)."""
    return _ingested_raw(spark, root)["video"]


def raw_log_gift_records(spark: SparkSession, root: str) -> DataFrame:
    """The gift table routed from raw log lines (gift-log columns, no recv_ts)."""
    return _ingested_raw(spark, root)["gift"]
