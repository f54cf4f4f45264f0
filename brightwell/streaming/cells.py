"""Applying the cell-store edit log as it streams in.

Edits may arrive in any split and order, but take effect in
``(batch_id, seq)`` order. A cell's state depends only on its own edits and
its row's ``delete_row`` edits, so each micro-batch:

1. appends its edits to the edit log (``log/batch=<id>``, bucketed by row
   key) and its edits of undeclared families to the quarantine;
2. recomputes only the rows the batch touched, from their buckets of the
   whole log (partition pruning skips the other buckets);
3. writes the touched buckets of the table anew (``state/batch=<id>``): their
   previous cells without those rows, plus the recomputed cells;
4. writes a manifest (``manifest/batch=<id>``) that says where the newest state
   of every bucket is. The newest manifest is the current table.

A replayed batch writes new attempts with the same rows and readers take
one finished attempt per batch, so replays are idempotent. A reader sees a
batch wholly or not at all, because its manifest comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brightwell.operators import cells as c
from brightwell.sources import fs
from brightwell.streaming import common

EDIT_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)


# The edit log is bucketed by a hash of the row key, so a micro-batch reads
# only the buckets of the rows it touched.
LOG_BUCKETS = 64
BUCKET = "bucket"


def apply_stream(
    spark: SparkSession,
    edits_path: str,
    caps: DataFrame,
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge the streamed edit log into the cell table below ``folder``."""
    edits = common.reader(spark, EDIT_SCHEMA, max_files_per_trigger).parquet(common.stream_path(spark, edits_path))
    log_dir, state_dir, quarantine_dir = f"{folder}/log", f"{folder}/state", f"{folder}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        bucket = F.pmod(F.hash(F.col("row_key")), F.lit(LOG_BUCKETS))
        common.write_batch(batch.withColumn(BUCKET, bucket), log_dir, batch_id, [BUCKET])
        _, bad = c.split_known_families(batch, caps)
        common.write_batch(bad.drop("cap"), quarantine_dir, batch_id)
        touched = batch.select("row_key").distinct()
        buckets = [r[0] for r in touched.select(bucket.alias("b")).distinct().collect()]
        # Every finished attempt of every batch, in the touched buckets only:
        # a replayed batch repeats its edits, and copies of an edit (same
        # batch_id and seq) apply once.
        log = session.read.parquet(log_dir).where(F.col(BUCKET).isin(buckets))
        log = log.where(F.col(common.BATCH) <= F.lit(batch_id)).select(*EDIT_SCHEMA.fieldNames())
        state, _ = c.apply_edits(log.join(touched, "row_key", "left_semi"), caps)
        places = _bucket_folders(session, folder, before=batch_id)
        if previous := [places.pop(b) for b in buckets if b in places]:
            kept = session.read.schema(c.CELL_SCHEMA).parquet(*previous).join(touched, "row_key", "left_anti")
            state = kept.unionByName(state)
        placed = state.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *c.CELL, "ts")
        written = common.write_batch(placed, state_dir, batch_id, [BUCKET])
        for child in fs.children(session, written):
            if child.startswith(f"{BUCKET}="):
                places[int(child.partition("=")[2])] = f"{written}/{child}"
        manifest = session.createDataFrame(list(places.items()), f"{BUCKET} int, folder string")
        common.write_batch(manifest.coalesce(1), f"{folder}/manifest", batch_id)

    common.run_until_drained(
        lambda: edits.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _bucket_folders(spark: SparkSession, folder: str, before: int | None = None) -> dict[int, str]:
    """Where the newest state of each bucket that has cells is, by the newest manifest."""
    manifest = common.latest_batch(spark, f"{folder}/manifest", before)
    return {} if manifest is None else {r[BUCKET]: r["folder"] for r in manifest.collect()}


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cell table kept by :func:`apply_stream`."""
    places = _bucket_folders(spark, folder).values()
    if not places:
        return spark.createDataFrame([], c.CELL_SCHEMA)
    return spark.read.schema(c.CELL_SCHEMA).parquet(*places)
