"""Packing small files into Hadoop SequenceFile and MapFile containers.

Each source directory becomes one container: the records of a directory
are routed to their own partition (the directory list is small: one entry
per folder, not per file) and each partition is written as one container.
The containers are then moved to ``<out>/<hex of the directory>/`` so the
layout itself records which directory a container holds.

MapFile containers are sorted by key (byte order of the name) within the
partition before writing, as MapFile requires strictly ascending keys, and
carry an ``index`` next to their ``data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwell.sources import fs

TEXT = "org.apache.hadoop.io.Text"
MAPFILE_FORMAT = "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat"


def dir_token(directory: str) -> str:
    """A file-system-safe folder name for a directory (hex of its UTF-8)."""
    return directory.encode("utf-8").hex()


def dir_from_token(token: str) -> str:
    return bytes.fromhex(token).decode("utf-8")


def _directories(records: DataFrame) -> list[str]:
    return [r["dir"] for r in records.select("dir").distinct().orderBy("dir").collect()]


def _routed(records: DataFrame):
    """(dir list, RDD of ((dir, name), content) with one partition per dir)."""
    dirs = _directories(records)
    index = {d: i for i, d in enumerate(dirs)}
    pairs = records.select("dir", "name", "content").rdd.map(lambda r: ((r[0], r[1]), r[2]))
    return dirs, pairs, index


def pack_sequence_files(records: DataFrame, out: str) -> list[str]:
    """Write one Text/Text SequenceFile (name, content) per directory.

    Returns the packed directories. ``out`` must not exist.
    """
    spark = records.sparkSession
    dirs, pairs, index = _routed(records)
    if not dirs:
        return dirs
    staging = f"{out}/_staging"
    routed = pairs.partitionBy(len(dirs), lambda key: index[key[0]]).map(lambda kv: (kv[0][1], kv[1]))
    routed.saveAsSequenceFile(staging)
    for i, d in enumerate(dirs):
        fs.move(spark, f"{staging}/part-{i:05d}", f"{out}/{dir_token(d)}/part-00000")
    return dirs


def pack_map_files(records: DataFrame, out: str) -> list[str]:
    """Write one sorted, indexed MapFile (name, content) per directory."""
    spark = records.sparkSession
    dirs, pairs, index = _routed(records)
    if not dirs:
        return dirs
    staging = f"{out}/_staging"
    ordered = pairs.repartitionAndSortWithinPartitions(
        len(dirs), lambda key: index[key[0]], keyfunc=lambda key: key[1].encode("utf-8")
    ).map(lambda kv: (kv[0][1], kv[1]))
    ordered.saveAsNewAPIHadoopFile(staging, MAPFILE_FORMAT, keyClass=TEXT, valueClass=TEXT)
    for i, d in enumerate(dirs):
        fs.move(spark, f"{staging}/part-r-{i:05d}", f"{out}/{dir_token(d)}")
    return dirs


def _container_dirs(spark: SparkSession, folder: str) -> list[str]:
    return [c for c in fs.children(spark, folder) if not c.startswith("_") and not c.startswith(".")]


SEQUENCE_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
# Never split a container file: one input split (partition) per container.
WHOLE_FILES = {"mapreduce.input.fileinputformat.split.minsize": str(1 << 62)}


def _records_by_container(spark: SparkSession, files: list[str], dirs: list[str], with_pos: bool = False):
    """An RDD of (dir, name, content[, pos]) over the given container files.

    The files are one comma-separated input, in the given order and never
    split, so input split ``i`` (partition ``i``) is ``files[i]`` and its
    records belong to ``dirs[i]``. One read serves every container. With
    ``with_pos`` each record also gets its 1-based position in its file.
    """
    sc = spark.sparkContext
    if not files:
        return sc.emptyRDD()
    pairs = sc.newAPIHadoopFile(",".join(files), SEQUENCE_INPUT, TEXT, TEXT, conf=WHOLE_FILES)
    if pairs.getNumPartitions() != len(files):
        raise RuntimeError("container files were split or skipped; cannot tell their folders apart")
    if with_pos:
        return pairs.mapPartitionsWithIndex(
            lambda i, kvs: ((dirs[i], k, v, pos) for pos, (k, v) in enumerate(kvs, start=1))
        )
    return pairs.mapPartitionsWithIndex(lambda i, kvs: ((dirs[i], k, v) for k, v in kvs))


def scan_sequence_files(spark: SparkSession, folder: str, with_dir: bool = False) -> DataFrame:
    """All (name, content) records of the SequenceFiles below ``folder``.

    With ``with_dir`` the packed directory comes first, from the layout.
    """
    sc = spark.sparkContext
    if not with_dir:
        rdd = sc.sequenceFile(f"{folder}/*/part-*", TEXT, TEXT)
        return spark.createDataFrame(rdd, "name string, content string")
    tokens = _container_dirs(spark, folder)
    files = [f"{folder}/{t}/part-00000" for t in tokens]
    rdd = _records_by_container(spark, files, [dir_from_token(t) for t in tokens])
    return spark.createDataFrame(rdd, "dir string, name string, content string")


def scan_map_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the MapFiles below ``folder`` with their 1-based key position.

    A MapFile keeps its records in key order and each is read whole as one
    partition, so a record's position is its index in that partition.
    """
    tokens = _container_dirs(spark, folder)
    files = [f"{folder}/{t}/data" for t in tokens]
    rdd = _records_by_container(spark, files, [dir_from_token(t) for t in tokens], with_pos=True)
    return spark.createDataFrame(rdd, "dir string, name string, content string, pos int")
