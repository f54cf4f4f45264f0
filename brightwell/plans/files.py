"""Small-file jobs: scan a landing area, pack each folder into a SequenceFile
or MapFile container, read containers back and count words in packed
files. Each takes ``(spark, root)``; ``root`` holds the ``small_files``
table, which has the shape of Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.operators import search_index
from brightwell.operators import words as w
from brightwell.sources import containers, sinks
from brightwell.sources.small_files import small_file_records


def _records(spark: SparkSession, root: str) -> DataFrame:
    return small_file_records(spark.read.parquet(workspace.table_path(root, "small_files")))


def small_files_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every kept small file as (dir, name, text content)."""
    return _records(spark, root)


def _packed_sequence_files(spark: SparkSession, root: str) -> str:
    out = workspace.new_dir(spark, "packed_seq")
    containers.pack_sequence_files(_records(spark, root), out)
    return out


def sequencefile_pack(spark: SparkSession, root: str) -> DataFrame:
    """Pack each folder into one SequenceFile; read all records back."""
    return containers.scan_sequence_files(spark, _packed_sequence_files(spark, root), with_dir=True)


def sequencefile_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read (name, content) records from containers packed from the table."""
    return containers.scan_sequence_files(spark, _packed_sequence_files(spark, root))


def _packed_map_files(spark: SparkSession, root: str) -> str:
    out = workspace.new_dir(spark, "packed_map")
    containers.pack_map_files(_records(spark, root), out)
    return out


def mapfile_pack(spark: SparkSession, root: str) -> DataFrame:
    """Pack each folder into one sorted, indexed MapFile; read it back."""
    return containers.scan_map_files(spark, _packed_map_files(spark, root))


def mapfile_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of per-folder MapFiles packed from the table, with key positions."""
    return containers.scan_map_files(spark, _packed_map_files(spark, root))


def count_packed_words(spark: SparkSession, packed: str, output: str, split_lines: bool = False) -> DataFrame:
    """Count tab-split words of whole packed contents; write sorted text.

    Content is split on tab only, so a newline stays inside a token; with
    ``split_lines`` each content is cut into lines first, which counts like
    the plain-text word count. Counts are kept as Parquet next to the text
    output (tokens may hold newlines, which a line-based text file cannot
    carry) and returned from there.
    """
    contents = containers.scan_sequence_files(spark, packed).select(F.col("content").alias("value"))
    if split_lines:
        lines = F.explode(F.split(F.col("value"), "\r?\n", -1))
        contents = contents.select(lines.alias("value"))
    counts_dir = f"{output}_counts"
    w.word_count(contents, "\t").write.parquet(counts_dir)
    counts = spark.read.parquet(counts_dir)
    sinks.write_sorted_pairs(counts, "word", "count", output)
    return counts


def word_count_packed(spark: SparkSession, root: str) -> DataFrame:
    """Tab-split word counts over the contents of packed small files."""
    return count_packed_words(spark, _packed_sequence_files(spark, root), workspace.new_dir(spark, "packed_word_counts"))


def small_files_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the landing area with the files that hold it, from an index on disk."""
    folder = workspace.new_dir(spark, "search_index")
    search_index.build_index(_records(spark, root), folder)
    return search_index.read_index(spark, folder)
