"""File-system calls through Hadoop's FileSystem API.

Going through the session's Hadoop configuration keeps these calls working
on every store Spark reads (local disk, HDFS, object stores).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``, sorted."""
    p, fs = _path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating the target's parent."""
    src, fs = _path(spark, source)
    dst, _ = _path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def completed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def new_version_name(prefix: str) -> str:
    """A child-folder name that sorts after every earlier one: time, then random."""
    return f"{prefix}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def completed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Children of ``folder`` named ``prefix...`` whose write finished, sorted."""
    if not exists(spark, folder):
        return []
    return [c for c in children(spark, folder) if c.startswith(prefix) and completed(spark, f"{folder}/{c}")]


def latest_completed(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Path of the newest finished ``prefix...`` child of ``folder``, if any."""
    done = completed_children(spark, folder, prefix)
    return f"{folder.rstrip('/')}/{done[-1]}" if done else None


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of every zero-length file below ``folder``.

    Walks the listing as an iterator and keeps only the empty files, so
    memory grows with their number, not with all files.
    """
    p, fs_ = _path(spark, folder)
    found = []
    files = fs_.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() == 0:
            found.append((status.getPath().toString(), int(status.getModificationTime())))
    return found
