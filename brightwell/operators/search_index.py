"""A search index over small files: which files hold a word, and how strongly it marks them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.sources import fs

BUCKET = "bucket"
# Start of the name of the folder that holds the buckets; their number follows.
BUCKETS = "buckets-"
INDEX_COLUMNS = ["word", "dir", "name", "count", "weight"]


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_counts(files: DataFrame) -> DataFrame:
    """Per word and file (``dir, name, content``): how often it occurs.

    Words are what stands between tabs and line ends, exactly as written.
    """
    words = files.select("dir", "name", F.explode(F.split("content", r"[\t\n\r]+")).alias("word"))
    return words.where("word <> ''").groupBy("word", "dir", "name").agg(F.count("*").alias("count"))


def build_index(files: DataFrame, folder: str, buckets: int = 64) -> None:
    """Write the index of ``files`` to the new ``folder``.

    ``weight`` is the count times ln(files / files with the word). The index is
    partitioned by a hash of the word and sorted by word in each file, so a look-up
    reads one bucket, and of it the row groups that can hold the word. Large
    buckets, as of a word that is in every file, are written as several files. Take
    more buckets for a larger index; look-ups find their number from the folder.
    """
    spark = files.sparkSession
    counts_dir = workspace.new_dir(spark, "word_counts")
    word_counts(files).write.parquet(counts_dir)
    counts = spark.read.parquet(counts_dir)
    spread = counts.groupBy("word").agg(F.count("*").alias("found_in"))
    weight = F.col("count") * F.log(F.lit(float(files.count())) / F.col("found_in"))
    weighted = counts.join(spread, "word").withColumn("weight", weight).withColumn(BUCKET, _bucket(F.col("word"), buckets))
    placed = weighted.select(*INDEX_COLUMNS, BUCKET).hint("rebalance", BUCKET)
    placed.sortWithinPartitions(BUCKET, "word", "dir", "name").write.partitionBy(BUCKET).parquet(
        f"{folder}/{BUCKETS}{buckets}"
    )


def _location(spark: SparkSession, folder: str) -> str:
    found = fs.latest_completed(spark, folder, BUCKETS)
    if found is None:
        raise FileNotFoundError(f"no finished search index in {folder}")
    return found


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of an index."""
    return spark.read.parquet(_location(spark, folder)).select(*INDEX_COLUMNS)


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The files that hold ``word``, from its bucket alone."""
    location = _location(spark, folder)
    buckets = int(location.rsplit(BUCKETS, 1)[1])
    index = spark.read.parquet(location)
    return index.where((F.col(BUCKET) == _bucket(F.lit(word), buckets)) & (F.col("word") == word)).select(*INDEX_COLUMNS)
