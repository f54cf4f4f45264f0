"""Estimates with bounded error: distinct counts, quantiles and heavy hitters.

Each estimate is a mergeable sketch or a partial aggregate, so every map
task reduces its rows before the shuffle and no group is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers give about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_per_group_via_vid(valid: DataFrame, broadcasts: DataFrame, value: str = "uid") -> DataFrame:
    """Estimated distinct ``value`` of gifts per broadcast area.

    One HLL sketch of senders per vid is built with partial aggregation (a
    hot vid becomes one sketch per task), joined to the broadcast rows, and
    the sketches of an area are unioned. A repeated broadcast row repeats a
    sketch, which a union ignores, as a distinct count should.
    """
    per_vid = (
        valid.where(F.col("vid").isNotNull())
        .groupBy("vid")
        .agg(F.hll_sketch_agg(F.col(value), HLL_LG_K).alias("_sk"))
    )
    joined = per_vid.join(broadcasts.select("vid", "area"), "vid", "inner")
    return joined.groupBy("area").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("double").alias("senders_est")
    )


def weighted_quantiles(
    counts: DataFrame, group: str, value: str, weight: str, probabilities: dict[str, float]
) -> DataFrame:
    """Nearest-rank quantiles per group from (group, value, weight) counts.

    For each output column ``name: p`` the result is the smallest value
    whose cumulative weight reaches ``ceil(p * total)``: the value at that
    exact rank. The input is already reduced to distinct values per group,
    so each group's window holds one row per distinct value.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = counts.withColumn("_cum", F.sum(weight).over(ordered)).withColumn("_total", F.sum(weight).over(whole))
    outputs = []
    for name, p in probabilities.items():
        target = F.greatest(F.lit(1), F.ceil(F.col("_total") * F.lit(p)))
        outputs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*outputs)


def heavy_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys whose row count is at least ``min_share`` of all non-null keys.

    Counts are exact partial aggregates; the total is a scalar subquery
    that Spark evaluates once and inlines into the filter.
    """
    keyed = df.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= total * F.lit(min_share)).select(key)


def top_k_counts(counts: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest counts (ties by key), via a top-k sort."""
    return counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)


def distinct_estimate(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row: estimated number of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(F.col(col), rsd).cast("double").alias("distinct_est"))
