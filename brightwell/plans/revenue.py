"""Jobs on gift revenue: reconciling the area report, a cube of subtotals and
sender segments. Each takes ``(spark, root)``; ``root`` holds the ``broadcasts``
and ``gift_events`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwell import workspace
from brightwell.operators import revenue
from brightwell.sources.logs import read_broadcasts, read_gifts

_GOLD_SQL = "CASE WHEN regexp_full_match(gold, '[+-]?[0-9]+') THEN CAST(try_cast(gold AS INTEGER) AS BIGINT) END"
_TIMED_SQL = f"""
SELECT vid, uid, good_id, timestamp, {_GOLD_SQL} AS gold FROM gift_events
WHERE ({_GOLD_SQL}) IS NOT NULL AND timestamp >= 0 AND timestamp < 100000000000"""


def _gifts(spark: SparkSession, root: str) -> DataFrame:
    return read_gifts(spark, workspace.table_path(root, "gift_events"))


def _broadcasts(spark: SparkSession, root: str) -> DataFrame:
    return read_broadcasts(spark, workspace.table_path(root, "broadcasts"))


def area_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many gifts and how much gold the area report misses, counts once or repeats."""
    return revenue.reconciled(_gifts(spark, root), _broadcasts(spark, root))


AREA_REPORT_RECONCILIATION_SQL = f"""
WITH m AS (SELECT vid, count(*) AS times FROM broadcasts GROUP BY vid),
g AS (
  SELECT CAST(recv_ts AT TIME ZONE 'UTC' AS DATE) AS day, {_GOLD_SQL} AS gold, coalesce(times, 0) AS times,
         CASE WHEN ({_GOLD_SQL}) IS NULL THEN 'invalid_gold' WHEN g.vid IS NULL THEN 'no_vid' WHEN times IS NULL THEN 'no_broadcast'
              WHEN times = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS outcome
  FROM gift_events g LEFT JOIN m ON g.vid = m.vid)
SELECT day, outcome, count(*) AS gifts, coalesce(sum(gold), 0)::BIGINT AS gold, coalesce(sum(gold * times), 0)::BIGINT AS reported_gold
FROM g GROUP BY ALL
"""


def gift_gold_cube(spark: SparkSession, root: str) -> DataFrame:
    """Gifts, gold and senders for every day, area and item, with all subtotals."""
    return revenue.gift_cube(_gifts(spark, root), _broadcasts(spark, root))


GIFT_GOLD_CUBE_SQL = f"""
WITH g AS (
  SELECT row_number() OVER () AS gift, vid, uid, good_id, gold, DATE '1970-01-01' + CAST(timestamp // 86400 AS INTEGER) AS day
  FROM ({_TIMED_SQL})),
a AS (SELECT DISTINCT vid, area FROM broadcasts WHERE vid IS NOT NULL),
e AS (SELECT gift, uid, good_id, gold, day, area FROM g JOIN a ON g.vid = a.vid),
c AS (
  SELECT grouping(day) = 1 AS d, grouping(area) = 1 AS r, grouping(good_id) = 1 AS i, day, area, good_id, gift,
         any_value(gold) AS gold, any_value(uid) AS uid
  FROM e GROUP BY gift, CUBE (day, area, good_id))
SELECT d, r, i, day, area, good_id, count(*) AS gifts, sum(gold)::BIGINT AS gold_sum, count(DISTINCT uid) AS senders FROM c GROUP BY ALL
"""


def sender_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every sender scored 1 to 5 by how recently, how often and how much they give."""
    folder = workspace.new_dir(spark, "sender_totals")
    revenue.sender_totals(_gifts(spark, root)).write.parquet(folder)
    return revenue.value_segments(spark.read.parquet(folder))


SENDER_VALUE_SEGMENTS_SQL = f"""
WITH t AS (SELECT uid, max(timestamp) AS last, count(*) AS gifts, sum(gold)::BIGINT AS gold_sum FROM ({_TIMED_SQL}) GROUP BY uid)
SELECT uid, to_timestamp(last) AS last_gift, gifts, gold_sum,
       CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY gifts) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY gold_sum) - 1) // count(*) OVER () AS INTEGER) AS value
FROM t
"""
