"""When broadcasts are on air: periods, peaks and a daily summary of streamers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brightwell.functions import digits_to_long, known_seconds
from brightwell.operators.gifts import utc_day

# Seconds whose running totals one task holds in order.
BUCKET_SECONDS = 86_400


def air_periods(log: DataFrame, *keys: str) -> DataFrame:
    """Per key, the smallest known start and the greatest known end in epoch seconds.

    A broadcast's log rows repeat and change; the two aggregates make one period
    of them, in any order. Times that are no plain digits are unknown (null).
    """
    start, end = (known_seconds(digits_to_long(F.col(c))) for c in ("start_time", "end_time"))
    return log.groupBy(*keys).agg(F.min(start).alias("start"), F.max(end).alias("end"))


def peak_live_by_area(log: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per area, the most broadcasts on air at once (``peak``) and when first (``peak_at``).

    A broadcast is on air from its start to just before its end. Starts and ends
    become changes per second, summed in every task. Running totals go over the
    seconds of each day and then over the days, so that no task sorts a whole
    area: at most a day's seconds, or 1.2 million days.
    """
    periods = air_periods(log, "area", "vid").where("start < end")
    changes = F.inline(F.array(*[F.struct(F.col(c).alias("second"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1))]))
    seconds = periods.select("area", changes).groupBy("area", "second").agg(F.sum("change").alias("change"))

    within = Window.partitionBy("area", "bucket").orderBy("second")
    live = seconds.withColumn("bucket", F.expr(f"second div {bucket_seconds}")).withColumn("live", F.sum("change").over(within))
    # The greatest total comes first, and of equal ones the earliest.
    buckets = live.groupBy("area", "bucket").agg(
        F.sum("change").alias("change"), F.max(F.struct("live", (-F.col("second")).alias("earliest"))).alias("top")
    )
    before = Window.partitionBy("area").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    live_then = F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("top.live")
    tops = buckets.select("area", F.struct(live_then.alias("live"), "top.earliest").alias("top"))
    return tops.groupBy("area").agg(F.max("top").alias("top")).select(
        "area", F.col("top.live").alias("peak"), F.timestamp_seconds(-F.col("top.earliest")).alias("peak_at")
    )


DAILY_SUMS = ["broadcasts", "live_seconds", "gifts", "gold_sum", "senders"]


def streamer_days(valid: DataFrame, log: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Per streamer and UTC day: ``broadcasts`` started, ``live_seconds``, ``gifts``, ``gold_sum``, ``senders``.

    ``valid`` are gifts with integer gold. A gift counts for every broadcast with
    its ``vid``. Gifts are summed per broadcast, day and sender before they meet
    the broadcasts, and then per streamer, day and sender, which makes the number
    of senders exact without counting a gift twice. With days given, only theirs
    are summed, from the gifts of those days alone.
    """

    def wanted(rows: DataFrame) -> DataFrame:
        if first_day is not None:
            rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
        if last_day is not None:
            rows = rows.where(F.col("day") <= F.lit(last_day).cast("date"))
        return rows

    periods = air_periods(log, "uid", "vid")
    length = F.greatest(F.coalesce(F.col("end") - F.col("start"), F.lit(0)), F.lit(0))
    started = wanted(periods.where("start is not null").withColumn("day", utc_day(F.col("start"))))
    started = started.groupBy("uid", "day").agg(F.count("*").alias("broadcasts"), F.sum(length).alias("live_seconds"))

    seconds = known_seconds(F.col("timestamp"))
    timed = wanted(valid.where(F.col("vid").isNotNull() & seconds.isNotNull()).withColumn("day", utc_day(seconds)))
    sums = [F.sum("gifts").alias("gifts"), F.sum("gold_sum").alias("gold_sum")]
    by_vid = timed.groupBy("vid", "day", F.col("uid").alias("sender")).agg(
        F.count("*").alias("gifts"), F.sum(F.col("gold").cast("bigint")).alias("gold_sum")
    )
    by_sender = by_vid.join(periods.select("uid", "vid"), "vid").groupBy("uid", "day", "sender").agg(*sums)
    given = by_sender.groupBy("uid", "day").agg(*sums, F.count("sender").alias("senders"))

    both = started.unionByName(given, allowMissingColumns=True).groupBy("uid", "day")
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in DAILY_SUMS])
