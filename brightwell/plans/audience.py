"""Jobs on streamers and their audience: live peaks, daily summaries, how long
senders stay and how late gifts arrive. Each takes ``(spark, root)``; ``root``
holds the ``broadcasts`` and ``gift_events`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.operators import air_time, senders
from brightwell.operators.gifts import valid_gifts
from brightwell.sources import catalog
from brightwell.sources.logs import read_broadcasts, read_gifts


def _gifts(spark: SparkSession, root: str) -> DataFrame:
    return read_gifts(spark, workspace.table_path(root, "gift_events"))


def _broadcasts(spark: SparkSession, root: str) -> DataFrame:
    return read_broadcasts(spark, workspace.table_path(root, "broadcasts"))


# Epoch seconds of a text column: plain digits below 10^11 (DuckDB).
_SECONDS_SQL = """
CASE WHEN regexp_full_match({0}, '[0-9]+') AND try_cast({0} AS BIGINT) < 100000000000 THEN try_cast({0} AS BIGINT) END"""
_PERIODS_SQL = f"""
SELECT {{0}}, vid, min({_SECONDS_SQL.format("start_time")}) AS s, max({_SECONDS_SQL.format("end_time")}) AS e
FROM broadcasts GROUP BY ALL"""


def peak_live_broadcasts_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per area, the most broadcasts on air at once, and when that was first so."""
    return air_time.peak_live_by_area(_broadcasts(spark, root))


PEAK_LIVE_BROADCASTS_BY_AREA_SQL = f"""
WITH p AS (SELECT * FROM ({_PERIODS_SQL.format("area")}) WHERE s < e),
c AS (SELECT area, s AS t, 1 AS n FROM p UNION ALL SELECT area, e, -1 FROM p),
l AS (SELECT DISTINCT area, t, sum(n) OVER (PARTITION BY area ORDER BY t) AS live FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY live DESC, t) AS k FROM l)
SELECT area, CAST(live AS BIGINT) AS peak, to_timestamp(t) AS peak_at FROM r WHERE k = 1
"""


def refresh_daily_summary(
    gifts: DataFrame, broadcasts: DataFrame, table: str, first_day: str | None = None, last_day: str | None = None
) -> None:
    """Summarise streamers by day into a catalog table that is partitioned by day.

    With days given (``YYYY-MM-DD``, inclusive), only these are computed and
    replaced, for instance after late gifts; all other days stay as they are.
    """
    summary = air_time.streamer_days(valid_gifts(gifts), broadcasts, first_day, last_day)
    covered = F.lit(True)
    if first_day is not None:
        covered = covered & (F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        covered = covered & (F.col("day") <= F.lit(last_day).cast("date"))
    catalog.replace_partitions(summary, table, "day", covered)


def streamer_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per streamer and day: broadcasts, air time, gifts, gold and distinct senders, from a warehouse table."""
    table = workspace.unique_name("streamer_days")
    refresh_daily_summary(_gifts(spark, root), _broadcasts(spark, root), table)
    return spark.table(table).select("uid", "day", *air_time.DAILY_SUMS)


STREAMER_DAILY_SUMMARY_SQL = f"""
WITH b AS ({_PERIODS_SQL.format("uid")}),
g AS (
  SELECT b.uid, timestamp // 86400 AS d, CAST(gold AS BIGINT) AS gold, g.uid AS sender
  FROM gift_events g JOIN b ON g.vid = b.vid
  WHERE regexp_full_match(gold, '[+-]?[0-9]+') AND try_cast(gold AS INTEGER) IS NOT NULL
    AND timestamp >= 0 AND timestamp < 100000000000),
started AS (
  SELECT uid, s // 86400 AS d, count(*) AS broadcasts, sum(greatest(coalesce(e - s, 0), 0)) AS live_seconds
  FROM b WHERE s IS NOT NULL GROUP BY ALL),
given AS (
  SELECT uid, d, count(*) AS gifts, sum(gold) AS gold_sum, count(DISTINCT sender) AS senders FROM g GROUP BY ALL)
SELECT uid, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, coalesce(broadcasts, 0), coalesce(live_seconds, 0)::BIGINT,
       coalesce(gifts, 0), coalesce(gold_sum, 0)::BIGINT, coalesce(senders, 0)
FROM started FULL JOIN given USING (uid, d)
"""


def sender_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Of the senders who first gave in a week, how many gave again in each later week."""
    return senders.weekly_retention(_gifts(spark, root))


SENDER_RETENTION_BY_WEEK_SQL = """
WITH w AS (
  SELECT DISTINCT uid, (timestamp // 86400 + 3) // 7 AS w FROM gift_events
  WHERE timestamp >= 0 AND timestamp < 100000000000),
f AS (SELECT uid, min(w) AS f FROM w GROUP BY uid),
c AS (SELECT f, w - f AS later, count(*) AS senders FROM w JOIN f ON w.uid IS NOT DISTINCT FROM f.uid GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(f * 7 - 3 AS INTEGER) AS cohort_week, CAST(later AS INTEGER) AS weeks_later, senders,
       senders / max(senders) OVER (PARTITION BY f) AS share
FROM c
"""


def gift_late_share(spark: SparkSession, root: str) -> DataFrame:
    """Per day of receipt, the share of gifts received more than 30 minutes after they were given."""
    return senders.late_share(_gifts(spark, root))


GIFT_LATE_SHARE_SQL = """
SELECT CAST(recv_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS gifts,
       count(*) FILTER (WHERE epoch_us(recv_ts) > (timestamp::HUGEINT + 1800) * 1000000) AS late,
       count(*) FILTER (WHERE epoch_us(recv_ts) > (timestamp::HUGEINT + 1800) * 1000000) / count(*) AS late_share
FROM gift_events WHERE timestamp IS NOT NULL GROUP BY 1
"""
