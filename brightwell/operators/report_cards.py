"""Report cards: every student's scores, ranks and total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(rows: DataFrame, points: str, *within: str) -> DataFrame:
    """Rows with ``rank``: one more than the rows with more points.

    Rows are counted by points first, and totals run over these counts, so that no
    task sorts all students of a subject.
    """
    more = Window.partitionBy(*within).orderBy(F.col(points).desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*within, points).agg(F.count("*").alias("_n"))
    ranks = counts.withColumn("rank", F.coalesce(F.sum("_n").over(more), F.lit(0)) + 1).drop("_n")
    return rows.join(ranks, [*within, points])


def report_cards(scores: DataFrame) -> DataFrame:
    """One row per student: ``id, name, scores, ranks, total, total_rank``.

    Scores outside 0 to 100 do not count; of several for one subject the greatest
    does. Equal points share a rank, and the next is skipped.
    """
    best = scores.where("score between 0 and 100").groupBy("id", "sub").agg(F.max("score").alias("score"), F.max("name").alias("name"))

    def by_subject(column: str):
        return F.map_from_entries(F.collect_list(F.struct("sub", column)))

    cards = _ranked(best, "score", "sub").groupBy("id").agg(
        F.max("name").alias("name"),
        by_subject("score").alias("scores"),
        by_subject("rank").alias("ranks"),
        F.sum("score").alias("total"),
    )
    return _ranked(cards, "total").select("id", "name", "scores", "ranks", "total", F.col("rank").alias("total_rank"))
