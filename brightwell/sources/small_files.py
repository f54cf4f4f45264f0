"""Small files as records of (directory, base name, text content).

Input has the shape of Spark's ``binaryFile`` source: ``path``,
``modificationTime``, ``length`` and ``content`` (bytes). Files whose name
starts with ``_`` or ``.`` and empty files are skipped. Content is decoded as
UTF-8 with each invalid byte sequence replaced by U+FFFD; line ends are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell.functions import valid_utf8_text
from brightwell.sources import fs


def small_file_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``dir, name, content`` for every kept file.

    ``keep_empty`` keeps files of length 0 (as empty content).
    """
    path = F.col("path")
    name = F.substring_index(path, "/", -1)
    directory = F.regexp_extract(path, r"^(.*)/", 1)
    keep = ~name.startswith("_") & ~name.startswith(".")
    if not keep_empty:
        keep = keep & (F.col("length") > F.lit(0))
    return files.where(keep).select(
        directory.alias("dir"), name.alias("name"), valid_utf8_text(F.col("content")).alias("content")
    )


def scan_small_files(spark: SparkSession, folder: str, keep_empty: bool = False) -> DataFrame:
    """Read every file below ``folder`` (recursively) as small-file records.

    Spark's ``binaryFile`` source yields no row for a zero-length file, so
    with ``keep_empty`` those files come from the file listing instead.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    if keep_empty:
        empty = spark.createDataFrame(
            [(path, ms, 0, bytearray()) for path, ms in fs.empty_files(spark, folder)],
            "path string, modificationTime bigint, length bigint, content binary",
        ).select(
            "path",
            F.timestamp_millis(F.col("modificationTime")).alias("modificationTime"),
            "length",
            "content",
        )
        files = files.unionByName(empty)
    return small_file_records(files, keep_empty)
