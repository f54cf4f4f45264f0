"""Jobs over text lines: tokens, word counts, line lengths, checkpointed and
cached scans, and word-frequency estimates. Each takes ``(spark, root)``;
``root`` holds the ``word_lines`` table (one text line per row).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.functions import pair_text
from brightwell.operators import materialize, sketches
from brightwell.operators import words as w
from brightwell.sources import sinks


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(workspace.table_path(root, "word_lines"))


# DuckDB: tokens of word_lines split like String.split on one delimiter.
def _tokens_sql(delim_sql: str) -> str:
    return f"""
SELECT unnest(CASE WHEN value <> '' AND s = '' THEN []::VARCHAR[] ELSE string_split(s, {delim_sql}) END) AS word
FROM (SELECT value, regexp_replace(value, '(' || {delim_sql} || ')+$', '') AS s FROM word_lines)
"""


SPACE_TOKENS_SQL = _tokens_sql("' '")
TAB_TOKENS_SQL = _tokens_sql("chr(9)")


def word_count_space(spark: SparkSession, root: str) -> DataFrame:
    """Count of every space-split token."""
    return w.word_count(_lines(spark, root), " ")


WORD_COUNT_SPACE_SQL = f"SELECT word, count(*) AS count FROM ({SPACE_TOKENS_SQL}) GROUP BY word"


def count_tab_words(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Count tab-split words and write ``word<TAB>count`` lines in byte order.

    Fails if ``output`` exists. Returns the counts read back from the folder.
    """
    sinks.write_sorted_pairs(w.word_count(lines, "\t"), "word", "count", output)
    return sinks.read_pairs(spark, output, "word", "count")


def word_count_tab(spark: SparkSession, root: str) -> DataFrame:
    """Tab-split word counts written as sorted word<TAB>count lines, read back."""
    return count_tab_words(spark, _lines(spark, root), workspace.new_dir(spark, "word_count_tab"))


WORD_COUNT_TAB_SQL = f"SELECT word, count(*) AS count FROM ({TAB_TOKENS_SQL}) GROUP BY word"


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m brightwell.plans.words INPUT OUTPUT``.

    Reads text files under INPUT and writes sorted tab-separated word counts
    to the new folder OUTPUT.
    """
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m brightwell.plans.words INPUT OUTPUT", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("word_count_tab").getOrCreate()
    sinks.write_sorted_pairs(w.word_count(spark.read.text(args[0]), "\t"), "word", "count", args[1])
    return 0


def flat_map_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-split token."""
    return w.tokens(_lines(spark, root), " ", out="token")


FLAT_MAP_TOKENS_SQL = f"SELECT word AS token FROM ({SPACE_TOKENS_SQL})"


def split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its tab-split fields."""
    return w.split_lines(_lines(spark, root), "\t")


SPLIT_FIELDS_SQL = """
SELECT value, CASE WHEN value <> '' AND s = '' THEN []::VARCHAR[] ELSE string_split(s, chr(9)) END AS fields
FROM (SELECT value, regexp_replace(value, '(' || chr(9) || ')+$', '') AS s FROM word_lines)
"""


def line_length(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its length in UTF-16 code units."""
    return w.line_lengths(_lines(spark, root))


# UTF-16 units: characters, plus one more for each beyond U+FFFF.
_UTF16_SQL = "(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"
LINE_LENGTH_SQL = f"SELECT value, CAST({_UTF16_SQL} AS INTEGER) AS length FROM word_lines"


def total_line_length(spark: SparkSession, root: str) -> DataFrame:
    """The summed UTF-16 length of all lines."""
    return w.total_line_length(_lines(spark, root))


TOTAL_LINE_LENGTH_SQL = f"SELECT CAST(sum({_UTF16_SQL}) AS BIGINT) AS total FROM word_lines"


def count_words_from_checkpoint(spark: SparkSession, lines: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Checkpoint the lines, count space-split words from it, save as text.

    A rerun with the same ``checkpoint`` folder reuses the written lines
    instead of reading the source again. Counts are saved as ``(word,count)``
    lines in ``output`` and returned read back from there.
    """
    saved = materialize.reusable_checkpoint(lines.select("value"), checkpoint)
    counts = w.word_count(saved, " ")
    sinks.write_lines(pair_text(F.col("word"), F.col("count")), counts, output)
    line = F.col("line")
    cut = F.length(line) - F.locate(",", F.reverse(line)) + F.lit(1)
    return sinks.read_lines(spark, output).select(
        line.substr(F.lit(2), cut - F.lit(2)).alias("word"),
        line.substr(cut + F.lit(1), F.length(line) - cut - F.lit(1)).cast("bigint").alias("count"),
    )


def checkpoint_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Space-split word counts from checkpointed lines, saved as text."""
    checkpoint = workspace.new_dir(spark, "word_lines_checkpoint")
    output = workspace.new_dir(spark, "word_counts_text")
    return count_words_from_checkpoint(spark, _lines(spark, root), checkpoint, output)


def cache_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Count the lines, then count again from a cached copy, then release it."""
    first, second, from_cache = materialize.count_twice_cached(_lines(spark, root))
    if not from_cache:
        raise RuntimeError("second count did not read the cached lines")
    return spark.createDataFrame([(first, second)], "first_count bigint, second_count bigint")


CACHE_REUSE_SQL = "SELECT count(*) AS first_count, count(*) AS second_count FROM word_lines"


def approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent space-split words with their counts.

    Counts are exact partial aggregates (well within any error bound); the
    top ``k`` come from a bounded top-k sort, never a full global sort.
    """
    counts = w.word_count(_lines(spark, root), " ")
    top = sketches.top_k_counts(counts, "word", "count", k)
    return top.select("word", F.col("count").alias("est_count"))


APPROX_TOP_WORDS_SQL = f"""
SELECT word, count AS est_count FROM ({WORD_COUNT_SPACE_SQL}) ORDER BY count DESC, word LIMIT 20
"""


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct space-split tokens."""
    return sketches.distinct_estimate(w.tokens(_lines(spark, root), " "), "word")


if __name__ == "__main__":
    sys.exit(main())
