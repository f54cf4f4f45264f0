"""Ranking, per-group top-n and totally ordered positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightwell import workspace


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep each group's first ``n`` rows under ``order``; ties do not extend.

    ``row_number() <= n`` on a literal ``n`` lets Spark plan a
    ``WindowGroupLimit`` before and after the shuffle, so each map task sends
    at most ``n`` rows per group and a large group never reaches one task
    whole. ``order`` must be total (end it with an id) for repeatable output.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Number all rows 1.. in a total order, without a single-partition window.

    A range-partitioned sort orders the rows. ``monotonically_increasing_id``
    then holds (partition, index within partition); each partition's offset
    comes from a per-partition count, one row per partition, which is
    broadcast. The sorted, numbered rows are checkpointed to the shared
    checkpoint folder first: range bounds come from a sample, so two
    evaluations of the sort could cut partitions differently; reading one
    reliable copy keeps offsets and numbers consistent, also after executor
    loss.
    """
    workspace.shared_root(df.sparkSession)
    indexed = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = (
        indexed.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        indexed.withColumn("_part", part)
        .join(F.broadcast(counts), "_part")
        .withColumn(pos_col, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_part", "_mid", "_offset")
    )
