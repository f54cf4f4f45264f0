"""Where gift revenue comes from: reconciliation, a cube of subtotals and sender segments."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightwell.functions import int32_or_null, known_seconds
from brightwell.operators.gifts import utc_day

INVALID_GOLD, NO_VID, NO_BROADCAST = "invalid_gold", "no_vid", "no_broadcast"
COUNTED_ONCE, COUNTED_REPEATEDLY = "counted_once", "counted_repeatedly"


def reconciled(gifts: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Per UTC day of receipt and outcome: ``gifts``, their ``gold``, and the ``reported_gold``.

    The area report counts a gift once for every broadcast row with its vid, so gold
    may be missing or repeated there. Gifts are summed per day and vid first; each of
    these sums meets one row that tells how often the vid was broadcast.
    """
    gold = int32_or_null(F.col("gold")).cast("bigint")
    day = utc_day(F.floor(F.unix_micros("recv_ts") / 1_000_000))
    by_vid = gifts.groupBy(day.alias("day"), "vid").agg(
        F.count("*").alias("all"), F.count(gold).alias("valid"), F.coalesce(F.sum(gold), F.lit(0)).alias("gold")
    )
    shown = broadcasts.where("vid is not null").groupBy("vid").agg(F.count("*").alias("times"))
    times = F.coalesce("times", F.lit(0))
    outcome = (
        F.when(F.col("vid").isNull(), NO_VID)
        .when(times == 0, NO_BROADCAST)
        .when(times == 1, COUNTED_ONCE)
        .otherwise(COUNTED_REPEATEDLY)
    )

    def part(name: Column, count: Column, gold: Column, reported: Column) -> Column:
        return F.struct(name.alias("outcome"), count.alias("gifts"), gold.alias("gold"), reported.alias("reported_gold"))

    none = F.lit(0).cast("bigint")
    parts = F.array(
        part(F.lit(INVALID_GOLD), F.col("all") - F.col("valid"), none, none),
        part(outcome, F.col("valid"), F.col("gold"), F.col("gold") * times),
    )
    rows = by_vid.join(shown, "vid", "left").select("day", F.inline(parts)).where("gifts > 0")
    return rows.groupBy("day", "outcome").agg(*[F.sum(c).alias(c) for c in ("gifts", "gold", "reported_gold")])


def gift_cube(gifts: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """``gifts``, ``gold_sum`` and distinct ``senders`` for each day, area and item, with all subtotals.

    ``all_days``, ``all_areas`` and ``all_goods`` mark subtotals. A gift belongs to
    every area that its broadcast has in the log, but counts once in rows over all
    areas. All sums of a sender meet in one task, which marks the first one of each
    day, of each item and of all. Distinct senders are then sums of these marks, so
    subtotals come from the few rows of the cube and not from the senders again.
    Gifts are dealt over a fixed number of tasks, so that each task's share is small;
    sums of a busy sender's gifts are made in several tasks first.
    """
    seconds = known_seconds(F.col("timestamp"))
    gold = int32_or_null(F.col("gold")).cast("bigint")
    tasks = int(gifts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    areas = broadcasts.where("vid is not null").groupBy("vid").agg(F.sort_array(F.collect_set(F.struct("area"))).alias("areas"))
    counted = gifts.where(gold.isNotNull() & seconds.isNotNull() & F.col("vid").isNotNull()).select(
        "vid", "uid", "good_id", utc_day(seconds).alias("day"), gold.alias("gold"), F.pmod(F.hash("vid", "timestamp"), F.lit(16)).alias("part")
    )
    sums = [F.sum("gifts").alias("gifts"), F.sum("gold_sum").alias("gold_sum")]
    some = ["uid", "day", "good_id", "part"]
    parts = counted.join(areas.repartition(tasks), "vid").repartition(tasks, *some).groupBy(*some, "areas").agg(
        F.count("*").alias("gifts"), F.sum("gold").alias("gold_sum")
    )

    area = F.transform("areas", lambda a: F.struct(F.lit(False).alias("all_areas"), a["area"].alias("area")))
    everywhere = F.array(F.struct(F.lit(True).alias("all_areas"), F.lit(None).cast("string").alias("area")))
    by_sender = parts.repartition(tasks, "uid").select("uid", "day", "good_id", "gifts", "gold_sum", F.inline(F.concat(area, everywhere)))
    by_sender = by_sender.groupBy("uid", "all_areas", "area", "day", "good_id").agg(*sums)

    def first(keys: list[str], order: list[str]) -> Column:
        """1 for one row of each sender, area and these keys, else 0."""
        rows = Window.partitionBy("uid", "all_areas", "area", *keys).orderBy(*order)
        return (F.row_number().over(rows) == 1).cast("int")

    marks = {
        (False, False): F.lit(1),
        (False, True): first(["day"], ["good_id"]),
        (True, True): first([], ["day", "good_id"]),
        (True, False): first(["good_id"], ["day"]),
    }
    marked = by_sender.select("*", *[mark.alias(f"senders_{at}") for at, mark in enumerate(marks.values())])
    keys = ["all_areas", "area", "day", "good_id"]
    cells = marked.groupBy(*keys).agg(*sums, *[F.sum(f"senders_{at}").alias(f"senders_{at}") for at in range(len(marks))])

    copies = [
        F.struct(
            F.lit(every_day).alias("all_days"),
            F.lit(every_good).alias("all_goods"),
            F.when(F.lit(not every_day), F.col("day")).alias("day"),
            F.when(F.lit(not every_good), F.col("good_id")).alias("good_id"),
            F.col(f"senders_{at}").alias("senders"),
        )
        for at, (every_day, every_good) in enumerate(marks)
    ]
    rows = cells.select("all_areas", "area", "gifts", "gold_sum", F.inline(F.array(*copies)))
    return rows.groupBy("all_days", "all_areas", "all_goods", "day", "area", "good_id").agg(*sums, F.sum("senders").alias("senders"))


def nth_smallest(rows: DataFrame, column: str, places: list[int], slots: int = 1 << 14) -> list[int]:
    """The values of a BIGINT column at the given places (from 1) of its order, exactly.

    Nothing is sorted: values are counted by equal ranges, and the range that holds
    a place is divided again until it is a single value, so the counts of at most
    ``slots`` ranges for each place reach the caller.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    ranges = [(low, high, place) for place in places]
    while any(lo < hi for lo, hi, _ in ranges):
        wanted = {(lo, hi): -(-(hi - lo + 1) // slots) for lo, hi, _ in ranges if lo < hi}
        at = [
            F.when(
                F.col(column).between(lo, hi),
                F.struct(F.lit(lo).cast("bigint").alias("low"), F.expr(f"cast((cast({column} as decimal(20)) - {lo}) div {width} as int)").alias("slot")),
            )
            for (lo, hi), width in wanted.items()
        ]
        counts: dict[int, dict[int, int]] = {}
        found = rows.select(F.coalesce(*at).alias("at")).where("at is not null").groupBy("at.low", "at.slot").count()
        for lo, slot, n in found.collect():
            counts.setdefault(lo, {})[slot] = n
        narrowed = []
        for lo, hi, place in ranges:
            if lo < hi:
                slots_here = sorted(counts[lo].items())
                ends = list(accumulate(n for _, n in slots_here))
                at_slot = next(i for i, end in enumerate(ends) if end >= place)
                place -= ends[at_slot - 1] if at_slot else 0
                width = wanted[(lo, hi)]
                lo = lo + slots_here[at_slot][0] * width
                hi = min(hi, lo + width - 1)
            narrowed.append((lo, hi, place))
        ranges = narrowed
    return [lo for lo, _, _ in ranges]


def sender_totals(gifts: DataFrame) -> DataFrame:
    """Per sender of gifts with valid gold and a known time: ``last_gift`` (seconds), ``gifts``, ``gold_sum``."""
    gold, seconds = int32_or_null(F.col("gold")).cast("bigint"), known_seconds(F.col("timestamp"))
    return gifts.where(gold.isNotNull() & seconds.isNotNull()).groupBy("uid").agg(
        F.max(seconds).alias("last_gift"), F.count("*").alias("gifts"), F.sum(gold).alias("gold_sum")
    )


def fifth(rows: DataFrame, column: str, senders: int) -> Column:
    """1 to 5: one more than the whole fifths of all rows that have a smaller value."""
    if not senders:
        return F.lit(1)
    bounds = nth_smallest(rows, column, [-(-senders * k // 5) for k in range(1, 5)])
    return sum(((F.col(column) > bound).cast("int") for bound in bounds), F.lit(1))


def value_segments(totals: DataFrame) -> DataFrame:
    """Senders scored 1 to 5 by how recently, how often and how much they give.

    ``totals`` comes from :func:`sender_totals` and is read several times, so write
    it first. Equal values get equal scores.
    """
    senders = totals.count()
    measures = {"recency": "last_gift", "frequency": "gifts", "value": "gold_sum"}
    scores = [fifth(totals, column, senders).alias(name) for name, column in measures.items()]
    return totals.select("uid", F.timestamp_seconds("last_gift").alias("last_gift"), "gifts", "gold_sum", *scores)
