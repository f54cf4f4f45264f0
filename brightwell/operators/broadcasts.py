"""Upsert of the broadcast log into a table keyed by ``vid``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwell.functions import digits_to_long

BROADCAST_TABLE_COLUMNS = [
    "vid",
    "uid",
    "area",
    "status",
    "start_time",
    "end_time",
    "watch_num",
    "share_num",
]

# Preference order among rows of one vid: the latest end_time, then the most
# views, then the greatest status; the remaining columns only make the
# choice deterministic when those tie.
_PREFERENCE = ["end_time", "watch_num", "status", "uid", "area", "start_time", "share_num"]


def typed_broadcasts(log: DataFrame) -> DataFrame:
    """Broadcast log rows in table form: times and shares as BIGINT."""
    return log.where(F.col("vid").isNotNull()).select(
        "vid",
        "uid",
        "area",
        "status",
        digits_to_long(F.col("start_time").cast("string")).alias("start_time"),
        digits_to_long(F.col("end_time").cast("string")).alias("end_time"),
        F.col("watch_num").try_cast("bigint").alias("watch_num"),
        digits_to_long(F.col("share_num").cast("string")).alias("share_num"),
    )


def merge_broadcasts(current: DataFrame | None, log: DataFrame) -> DataFrame:
    """The table after merging ``log`` rows into ``current`` (may be None).

    The kept row of a vid is the maximum of a struct in preference order
    (nulls lowest). A maximum does not depend on order, batching or repeats,
    so re-running the merge, or merging in any split, gives the same table.
    The aggregation is partial per map task, so a vid with many rows is
    reduced before the shuffle.
    """
    incoming = typed_broadcasts(log)
    rows = incoming if current is None else current.select(*BROADCAST_TABLE_COLUMNS).unionByName(incoming)
    best = F.max(F.struct(*[F.col(c) for c in _PREFERENCE])).alias("_best")
    return rows.groupBy("vid").agg(best).select("vid", *[F.col(f"_best.{c}").alias(c) for c in _PREFERENCE]).select(
        *BROADCAST_TABLE_COLUMNS
    )
