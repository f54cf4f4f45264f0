"""Where jobs put the files they write along the way.

Every intermediate table, checkpoint and report folder goes below the folder
the session names in ``spark.checkpoint.dir``; on a cluster that is shared
storage every executor can reach. Only when the setting is absent (a local
run or a test) do we make a private temporary folder and register it as the
checkpoint folder, so later calls in the same session reuse it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, set up once if the session has none."""
    root = spark.conf.get(_CONF_KEY, None)
    sc = spark.sparkContext
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random child folder; work beside it.
        return current.rsplit("/", 1)[0]
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set {_CONF_KEY} to a folder that all machines share")
    root = tempfile.mkdtemp(prefix="brightwell-")
    sc.setCheckpointDir(root)
    return root


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def table_path(root: str, name: str) -> str:
    """Location of one input table below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
