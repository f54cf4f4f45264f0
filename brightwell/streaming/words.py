"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brightwell.operators import words as w
from brightwell.streaming import common

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def word_counts(
    spark: SparkSession,
    lines_path: str,
    out: str,
    checkpoint: str,
    delimiter: str = " ",
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-word counts as streaming state; write those that a batch changed.

    Lines are read from Parquet files with a ``value`` column. A micro-batch costs
    what its own words cost, however many were counted before.
    """
    lines = common.reader(spark, LINE_SCHEMA, max_files_per_trigger).parquet(common.stream_path(spark, lines_path))
    counts = w.word_count(lines, delimiter)

    def sink(batch: DataFrame, batch_id: int) -> None:
        common.write_changes(batch, out, ["word"], batch_id)

    common.run_until_drained(
        lambda: counts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts kept by :func:`word_counts`."""
    return common.current_rows(spark, out, ["word"])
