"""How long gift senders stay, and how late their gifts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brightwell.functions import known_seconds

# 1970-01-01 was a Thursday; week 0 begins on the Monday before it.
_DAYS_SINCE_MONDAY = 3


def active_weeks(gifts: DataFrame) -> DataFrame:
    """Per sender and span of 64 weeks: ``first`` week, ``span`` and a bitmap ``weeks``.

    A sender's gifts become bits in every task, so one who gives all the time
    costs no more than others.
    """
    day = F.floor(known_seconds(F.col("timestamp")) / 86_400)
    week = F.floor((day + _DAYS_SINCE_MONDAY) / 7)
    weeks = gifts.select("uid", week.alias("week")).where("week is not null")
    return weeks.groupBy("uid", F.expr("week div 64").alias("span")).agg(
        F.min("week").alias("first"), F.bit_or(F.expr("shiftleft(1L, cast(week % 64 as int))")).alias("weeks")
    )


def weekly_retention(gifts: DataFrame) -> DataFrame:
    """Per week of first gift and weeks since then: ``senders`` who gave again, and their ``share``.

    Senders with the same bitmap are counted together before bits become weeks
    again, so no gift is compared with another.
    """
    spans = active_weeks(gifts)
    senders = spans.groupBy("uid").agg(
        F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("span", "weeks"))).alias("spans")
    )
    alike = senders.groupBy("first", "spans").agg(F.count("*").alias("senders")).selectExpr("first", "senders", "inline(spans)")
    bit = "explode(filter(sequence(0, 63), b -> getbit(weeks, b) = 1))"
    active = alike.selectExpr("first", "senders", "span", f"{bit} AS bit")
    later = (F.col("span") * 64 + F.col("bit") - F.col("first")).cast("int")
    counts = active.groupBy("first", later.alias("weeks_later")).agg(F.sum("senders").alias("senders"))
    # Everyone gave in their first week, so its count is the cohort's size.
    everyone = F.max("senders").over(Window.partitionBy("first"))
    monday = F.date_from_unix_date((F.col("first") * 7 - _DAYS_SINCE_MONDAY).cast("int"))
    return counts.select(monday.alias("cohort_week"), "weeks_later", "senders", (F.col("senders") / everyone).alias("share"))


def late_share(gifts: DataFrame, late_after_seconds: int = 1800) -> DataFrame:
    """Per UTC day of receipt: ``gifts``, those received ``late``, and their share.

    Times compare as numbers of microseconds, so event times that no date can show
    count as well.
    """
    received = F.unix_micros("recv_ts")
    due = (F.col("timestamp").cast("decimal(20,0)") + late_after_seconds) * 1_000_000
    day = F.date_from_unix_date(F.floor(received / 86_400_000_000).cast("int"))
    timed = gifts.where("timestamp is not null").select(day.alias("day"), (received > due).cast("int").alias("late"))
    return timed.groupBy("day").agg(F.count("*").alias("gifts"), F.sum("late").alias("late")).withColumn(
        "late_share", F.col("late") / F.col("gifts")
    )
