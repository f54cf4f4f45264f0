"""Jobs over the student score table (``id, name, sub, score``): sorting,
ranking, grouping, folds, side effects and text output. Each takes
``(spark, root)``; ``root`` holds the ``scores`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.functions import pair_text
from brightwell.operators import materialize
from brightwell.operators.ranking import top_n_per_group, with_position
from brightwell.operators.report_cards import report_cards
from brightwell.sources import sinks


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(workspace.table_path(root, "scores"))


# The repeatable full order of score rows.
def _score_order():
    return [
        F.col("score").desc_nulls_last(),
        F.col("id").asc(),
        F.col("sub").asc(),
        F.col("name").asc(),
    ]


def top_scores_per_subject(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per subject, the three highest-scoring rows (ties by id; nulls left out)."""
    scored = _scores(spark, root).where(F.col("score").isNotNull())
    top = top_n_per_group(scored, ["sub"], [F.col("score").desc(), F.col("id").asc()], n)
    return top.select("sub", F.col("rank").cast("int").alias("rank"), "id", "score")


TOP_SCORES_PER_SUBJECT_SQL = """
SELECT sub, CAST(rk AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY sub ORDER BY score DESC, id) AS rk
  FROM scores WHERE score IS NOT NULL) WHERE rk <= 3
"""


def scores_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Every score row with its 1-based position, highest score first."""
    return with_position(_scores(spark, root), _score_order()).select("pos", "id", "name", "sub", "score")


SCORES_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id, sub, name) AS pos, id, name, sub, score FROM scores
"""


def score_key_swap_sorted(spark: SparkSession, root: str) -> DataFrame:
    """(score, id) pairs with their position, highest score first."""
    swapped = _scores(spark, root).select("score", "id")
    return with_position(swapped, [F.col("score").desc_nulls_last(), F.col("id").asc()]).select("pos", "score", "id")


SCORE_KEY_SWAP_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS pos, score, id FROM scores
"""


def take_top_scores(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the repeatable order, via a top-k sort.

    The top-k sort keeps at most ``n`` rows per task; numbering those ``n``
    rows in one window is then bounded by ``n``.
    """
    top = _scores(spark, root).orderBy(*_score_order()).limit(n)
    pos = F.row_number().over(Window.orderBy(*_score_order())).cast("bigint")
    return top.select(pos.alias("pos"), "id", "name", "sub", "score")


TAKE_TOP_SCORES_SQL = f"SELECT * FROM ({SCORES_SORTED_SQL}) WHERE pos <= 10"


def subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count per subject."""
    return _scores(spark, root).groupBy("sub").agg(F.count(F.lit(1)).alias("count"))


SUBJECT_COUNTS_SQL = "SELECT sub, count(*) AS count FROM scores GROUP BY sub"


def distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The distinct subjects."""
    return _scores(spark, root).select("sub").distinct()


DISTINCT_SUBJECTS_SQL = "SELECT DISTINCT sub FROM scores"


def subject_ids_gathered(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, all its student ids, sorted, duplicates kept."""
    return _scores(spark, root).groupBy("sub").agg(F.sort_array(F.collect_list("id")).alias("ids"))


SUBJECT_IDS_GATHERED_SQL = "SELECT sub, list(id ORDER BY id) AS ids FROM scores GROUP BY sub"


def subject_students_gathered(spark: SparkSession, root: str) -> DataFrame:
    """Per subject, all its (id, score) pairs, sorted, duplicates kept."""
    pairs = F.collect_list(F.struct(F.col("id").alias("id"), F.col("score").alias("score")))
    return _scores(spark, root).groupBy("sub").agg(F.sort_array(pairs).alias("students"))


SUBJECT_STUDENTS_GATHERED_SQL = """
SELECT sub, list({'id': id, 'score': score} ORDER BY id, score NULLS FIRST) AS students FROM scores GROUP BY sub
"""


def score_reduce_sum(spark: SparkSession, root: str) -> DataFrame:
    """The 64-bit total of all scores."""
    return _scores(spark, root).agg(F.sum(F.col("score").cast("bigint")).alias("total"))


SCORE_REDUCE_SUM_SQL = "SELECT CAST(sum(score) AS BIGINT) AS total FROM scores"


def score_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of score rows."""
    return _scores(spark, root).agg(F.count(F.lit(1)).alias("rows"))


SCORE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM scores"


def score_accumulated_sum(spark: SparkSession, root: str) -> DataFrame:
    """Count rows; the score total is an observed metric of the same pass."""
    rows, total = materialize.count_with_side_total(_scores(spark, root), F.col("score"))
    return spark.createDataFrame([(rows, total)], "rows bigint, total bigint")


SCORE_ACCUMULATED_SUM_SQL = "SELECT count(*) AS rows, CAST(coalesce(sum(score), 0) AS BIGINT) AS total FROM scores"


def score_doubled(spark: SparkSession, root: str) -> DataFrame:
    """Each score row with twice its score."""
    return _scores(spark, root).select("id", "sub", (F.col("score") * F.lit(2)).alias("doubled"))


SCORE_DOUBLED_SQL = "SELECT id, sub, score * 2 AS doubled FROM scores"


def even_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score rows whose score is even."""
    return _scores(spark, root).where(F.col("score") % F.lit(2) == F.lit(0))


EVEN_SCORES_SQL = "SELECT id, name, sub, score FROM scores WHERE score % 2 = 0"


def score_times_factor(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Scale by a shared read-only value; a literal ships with the plan."""
    return _scores(spark, root).select("id", "sub", (F.col("score") * F.lit(factor)).alias("scaled"))


SCORE_TIMES_FACTOR_SQL = "SELECT id, sub, score * 3 AS scaled FROM scores"


def score_key_by(spark: SparkSession, root: str) -> DataFrame:
    """Score rows keyed by (subject, id) with the score as value."""
    return _scores(spark, root).select(
        F.struct(F.col("sub").alias("sub"), F.col("id").alias("id")).alias("key"), F.col("score").alias("value")
    )


SCORE_KEY_BY_SQL = "SELECT {'sub': sub, 'id': id} AS key, score AS value FROM scores"


def collect_subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the per-subject counts to the calling program as a local list.

    The list has one row per subject, so it is small by construction. It is
    returned as a frame built from that local list.
    """
    local = subject_counts(spark, root).collect()
    return spark.createDataFrame([(r["sub"], r["count"]) for r in local], "sub string, count bigint")


def for_each_score_visit(spark: SparkSession, root: str) -> DataFrame:
    """Run a side effect on every row on the executors; report rows seen."""
    # The side effect reads every field of the row where it lives.
    visited = materialize.for_each_row(_scores(spark, root), lambda row: len(tuple(row)))
    return spark.createDataFrame([(visited,)], "visited bigint")


FOR_EACH_SCORE_VISIT_SQL = "SELECT count(*) AS visited FROM scores"


def subject_count_text_sink(spark: SparkSession, root: str) -> DataFrame:
    """Per-subject counts written as (sub,count) text lines, read back."""
    out = workspace.new_dir(spark, "subject_counts_text")
    sinks.write_lines(pair_text(F.col("sub"), F.col("count")), subject_counts(spark, root), out)
    return sinks.read_lines(spark, out)


SUBJECT_COUNT_TEXT_SINK_SQL = "SELECT '(' || sub || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM scores GROUP BY sub"


def student_report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every student's scores and ranks by subject, their total and its rank."""
    return report_cards(_scores(spark, root))


STUDENT_REPORT_CARDS_SQL = """
WITH b AS (SELECT id, sub, max(score) AS score, max(name) AS name FROM scores WHERE score BETWEEN 0 AND 100 GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY sub ORDER BY score DESC) AS r FROM b),
c AS (SELECT id, max(name) AS name, map_from_entries(list({'k': sub, 'v': score})) AS scores, map_from_entries(list({'k': sub, 'v': r})) AS ranks,
             CAST(sum(score) AS BIGINT) AS total FROM r GROUP BY id)
SELECT *, rank() OVER (ORDER BY total DESC) AS total_rank FROM c
"""
