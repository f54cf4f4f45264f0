"""The gift report and its building blocks.

Input frames carry the log columns (see ``brightwell.sources.logs``). Gold is
text in the log; a gift counts only when its gold is a strict 32-bit integer
(``int32_or_null``). Invalid gifts are never silently lost: the ingest step
writes them to a quarantine.

The report plan is the classic pre-aggregated star join:

1. sum gold per broadcast ``vid`` (partial aggregation in every map task, so
   the hottest broadcast becomes one row per task before any shuffle);
2. join the per-vid totals to the broadcast rows (one row per vid on the gift
   side, so a hot vid cannot skew the join);
3. sum per (streamer uid, area);
4. keep each area's top ``n`` with a window limit, and format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.functions import format_ranked_list, int32_or_null
from brightwell.operators.ranking import top_n_per_group

GIFT_TABLE_COLUMNS = ["uid", "vid", "good_id", "gold", "event_time", "type", "recv_ts"]
GIFT_LOG_COLUMNS = ["uid", "vid", "good_id", "gold", "timestamp", "type", "recv_ts"]

VALID = "valid"
QUARANTINE = "quarantine"
# Epoch seconds of the first and last moment of the years 1 to 9999.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def parse_gold(gifts: DataFrame) -> DataFrame:
    """``gold`` as written, ``gold_int`` (null when invalid) and ``valid``."""
    parsed = int32_or_null(F.col("gold"))
    return gifts.select(
        F.col("gold"),
        parsed.alias("gold_int"),
        parsed.isNotNull().alias("valid"),
    )


def valid_gifts(gifts: DataFrame) -> DataFrame:
    """Gifts whose gold is a strict 32-bit integer; ``gold`` becomes INT."""
    return gifts.withColumn("gold", int32_or_null(F.col("gold"))).where(F.col("gold").isNotNull())


def rejected_gifts(gifts: DataFrame) -> DataFrame:
    """Gifts whose gold is no strict 32-bit integer, as they came."""
    return gifts.where(int32_or_null(F.col("gold")).isNull())


def typed_gifts(gifts: DataFrame) -> DataFrame:
    """Valid gifts as table rows: gold INT and ``event_time`` from epoch seconds."""
    return valid_gifts(gifts).select(
        "uid",
        "vid",
        "good_id",
        "gold",
        event_time(_epoch_seconds()).alias("event_time"),
        "type",
        _recv_ts(),
    )


def _epoch_seconds() -> Column:
    """The log's ``timestamp`` as BIGINT seconds (text input is parsed)."""
    return F.col("timestamp").try_cast("bigint")


def event_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as TIMESTAMP; null when outside the years 1 to 9999."""
    return F.when(epoch_seconds.between(*TIMESTAMP_SECONDS), F.timestamp_seconds(epoch_seconds))


def _recv_ts() -> Column:
    """The collector's receive time as TIMESTAMP (text input is parsed)."""
    return F.col("recv_ts").try_cast("timestamp").alias("recv_ts")


def staged_gifts(gifts: DataFrame) -> DataFrame:
    """Every gift with a ``quality`` flag, ready for one partitioned write.

    Valid rows carry the typed columns; quarantined rows carry the original
    text of gold (``gold_text``) and the original ``timestamp``. Writing this
    once, partitioned by ``quality``, gives both the table and the quarantine
    from a single scan of the log.
    """
    parsed = int32_or_null(F.col("gold"))
    return gifts.select(
        "uid",
        "vid",
        "good_id",
        parsed.alias("gold"),
        F.when(parsed.isNull(), F.col("gold")).alias("gold_text"),
        _epoch_seconds().alias("timestamp"),
        event_time(_epoch_seconds()).alias("event_time"),
        "type",
        _recv_ts(),
        F.when(parsed.isNull(), F.lit(QUARANTINE)).otherwise(F.lit(VALID)).alias("quality"),
    )


def staged_valid(staged: DataFrame) -> DataFrame:
    """The gift table view of a staged write."""
    return staged.where(F.col("quality") == VALID).select(*GIFT_TABLE_COLUMNS)


def staged_quarantine(staged: DataFrame) -> DataFrame:
    """The quarantine view of a staged write, with the original values."""
    return staged.where(F.col("quality") == QUARANTINE).select(
        "uid", "vid", "good_id", F.col("gold_text").alias("gold"), "timestamp", "type", "recv_ts"
    )


def gift_totals_per_broadcast(valid: DataFrame) -> DataFrame:
    """Per non-null vid: ``gold_sum`` (64-bit) and ``gifts`` (valid rows)."""
    return (
        valid.where(F.col("vid").isNotNull())
        .groupBy("vid")
        .agg(F.sum(F.col("gold").cast("bigint")).alias("gold_sum"), F.count(F.lit(1)).alias("gifts"))
    )


def gift_broadcast_pairs(valid: DataFrame, broadcasts: DataFrame, null_safe: bool = False) -> DataFrame:
    """One row per (valid gift, broadcast row) with equal vid.

    Null vids match nothing, unless ``null_safe`` makes a null vid match a
    null vid.
    """
    g = valid.select("vid", F.col("uid").alias("sender_uid"), "gold")
    b = broadcasts.select(F.col("vid").alias("_bvid"), F.col("uid").alias("streamer_uid"), "area")
    cond = g["vid"].eqNullSafe(b["_bvid"]) if null_safe else g["vid"] == b["_bvid"]
    return g.join(b, cond, "inner").select("vid", "streamer_uid", "area", "sender_uid", "gold")


def broadcast_gold(valid: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Per broadcast row whose vid has valid gifts: its vid's total gold."""
    totals = gift_totals_per_broadcast(valid).select("vid", "gold_sum")
    return broadcasts.select("vid", "uid", "area").join(totals, "vid", "inner").select(
        "vid", "uid", "area", "gold_sum"
    )


def streamer_gold_by_area(valid: DataFrame, broadcasts: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (streamer uid, area[, extra keys]): total gold, 64-bit.

    ``extra_keys`` are gift-side grouping columns (such as ``day``) carried
    through the pre-aggregation.
    """
    keys = ["vid", *extra_keys]
    per_vid = (
        valid.where(F.col("vid").isNotNull())
        .groupBy(*keys)
        .agg(F.sum(F.col("gold").cast("bigint")).alias("gold_sum"))
    )
    joined = per_vid.join(broadcasts.select("vid", "uid", "area"), "vid", "inner")
    return joined.groupBy("uid", "area", *extra_keys).agg(F.sum("gold_sum").alias("gold_sum"))


def area_report(streamer_gold: DataFrame, n: int = 4, group_keys: tuple[str, ...] = ("area",)) -> DataFrame:
    """Per group: the ``n`` best streamers as ``uid:gold`` items in rank order.

    Ties break by ascending uid compared as text, so the report repeats.
    """
    top = top_n_per_group(
        streamer_gold,
        list(group_keys),
        [F.col("gold_sum").desc(), F.col("uid").asc()],
        n,
        rank_col="_rank",
    )
    item = F.concat(F.col("uid"), F.lit(":"), F.col("gold_sum").cast("string"))
    return top.groupBy(*group_keys).agg(format_ranked_list(F.col("_rank"), item).alias("top_n"))


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of session time zone.

    Null when outside the years 1 to 9999.
    """
    seconds = epoch_seconds.try_cast("bigint")
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))
    return F.when(seconds.between(*TIMESTAMP_SECONDS), day)


def top_streamers_by_area(valid: DataFrame, broadcasts: DataFrame, n: int = 4) -> DataFrame:
    """Per area, the ``n`` streamers who earned the most gold."""
    return area_report(streamer_gold_by_area(valid, broadcasts), n).select("area", "top_n")


def daily_top_streamers_by_area(valid: DataFrame, broadcasts: DataFrame, n: int = 4) -> DataFrame:
    """Per UTC day of the gift and area, that day's ``n`` best streamers."""
    dated = valid.where(F.col("timestamp").isNotNull()).withColumn("day", utc_day(F.col("timestamp")))
    gold = streamer_gold_by_area(dated, broadcasts, extra_keys=("day",))
    return area_report(gold, n, group_keys=("day", "area")).select("day", "area", "top_n")
