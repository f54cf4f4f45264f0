"""Streaming jobs: equal to their batch results, and restartable."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brightwell.operators import cells as c
from brightwell.plans import gifts, streams, words
from brightwell.sources import fs
from brightwell.streaming import cells as stream_cells
from brightwell.streaming import common
from brightwell.streaming import gifts as stream_gifts
from tests.compare import assert_same, duck, folders
from tests.test_cells import EDIT_SCHEMA_COLS, model

CASES = [
    (streams.stream_gift_ingest, gifts.GIFT_LOG_LOAD_SQL),
    (streams.stream_gift_dedup, streams.STREAM_GIFT_DEDUP_SQL),
    (streams.stream_area_leaderboard, gifts.TOP_STREAMERS_BY_AREA_SQL),
    (streams.stream_broadcast_gold_windows, streams.STREAM_BROADCAST_GOLD_WINDOWS_SQL),
    (streams.stream_word_count, words.WORD_COUNT_SPACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", folders())
def test_stream_equals_batch(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def _split_into_landing(spark, source: str, parts: int, key, shuffle: bool = False) -> tuple[str, list[str]]:
    """Write a table as several files, one per key bucket, in a landing folder."""
    staging = os.path.join(tempfile.mkdtemp(prefix="landing-src-"), "parts")
    bucket = F.abs(F.hash(key)) if isinstance(key, str) else key
    df = spark.read.parquet(source).withColumn("_part", bucket % parts)
    df.write.partitionBy("_part").parquet(staging)
    order = list(range(parts))
    if shuffle:
        random.Random(7).shuffle(order)
    files = []
    for p in order:
        folder = os.path.join(staging, f"_part={p}")
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    return tempfile.mkdtemp(prefix="landing-"), files


def _arrive(landing: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(landing, f"{len(os.listdir(landing)):04d}-{os.path.basename(f)}"))


def test_ingest_restarts_without_loss_or_repeats(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    landing, files = _split_into_landing(spark, f"{root}/gift_events.parquet", 4, "uid")
    base = tempfile.mkdtemp(prefix="ingest-")
    out, checkpoint = f"{base}/out", f"{base}/ck"
    _arrive(landing, files[:2])
    stream_gifts.ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    _arrive(landing, files[2:])
    stream_gifts.ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    stream_gifts.ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    table, quarantine = stream_gifts.ingested_tables(spark, out)
    assert_same(table, duck(root), gifts.GIFT_LOG_LOAD_SQL)
    total = spark.read.parquet(f"{root}/gift_events.parquet").count()
    assert table.count() + quarantine.count() == total


def test_cell_stream_any_arrival_order(spark, data_dir):
    root = f"{data_dir}/{folders()[-1]}"
    landing, files = _split_into_landing(spark, f"{root}/cell_edits.parquet", 5, "batch_id", shuffle=True)
    caps = spark.read.parquet(f"{root}/family_caps.parquet")
    base = tempfile.mkdtemp(prefix="cells-")
    _arrive(landing, files[:3])
    stream_cells.apply_stream(spark, landing, caps, f"{base}/t", f"{base}/ck", max_files_per_trigger=1)
    _arrive(landing, files[3:])
    stream_cells.apply_stream(spark, landing, caps, f"{base}/t", f"{base}/ck", max_files_per_trigger=2)
    got = Counter(tuple(r) for r in stream_cells.current_table(spark, f"{base}/t").collect())
    edits = [tuple(r) for r in spark.read.parquet(f"{root}/cell_edits.parquet").select(*EDIT_SCHEMA_COLS).collect()]
    assert got == model(edits, {r.family: r.max_versions for r in caps.collect()})


def test_cell_stream_plan_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = Counter(tuple(r) for r in streams.stream_cell_edits_apply(spark, root).collect())
    edits = spark.read.parquet(f"{root}/cell_edits.parquet")
    caps = spark.read.parquet(f"{root}/family_caps.parquet")
    table, _ = c.apply_edits(edits, caps)
    assert got == Counter(tuple(r) for r in table.collect())


def test_leaderboard_restarts_to_the_batch_report(spark, data_dir):
    root = f"{data_dir}/{folders()[-1]}"
    landing, files = _split_into_landing(spark, f"{root}/gift_events.parquet", 3, "timestamp")
    broadcasts = stream_gifts.static_broadcasts(spark, f"{root}/broadcasts.parquet")
    base = tempfile.mkdtemp(prefix="board-")
    _arrive(landing, files[:1])
    stream_gifts.leaderboard(spark, landing, broadcasts, f"{base}/out", f"{base}/ck")
    _arrive(landing, files[1:])
    stream_gifts.leaderboard(spark, landing, broadcasts, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)
    assert_same(stream_gifts.current_leaderboard(spark, f"{base}/out"), duck(root), gifts.TOP_STREAMERS_BY_AREA_SQL)


def test_windows_over_unordered_batches(spark, data_dir):
    """Four files in no order, one per batch; the first has a made-up gift dated a day ahead."""
    root = f"{data_dir}/sf0.01"
    landing, files = _split_into_landing(spark, f"{root}/gift_events.parquet", 4, F.monotonically_increasing_id())
    base = tempfile.mkdtemp(prefix="windows-")
    ahead = spark.read.parquet(f"{root}/gift_events.parquet").where("vid is not null and timestamp is not null").orderBy("recv_ts").limit(1)
    ahead = ahead.selectExpr("uid", "'ahead' as vid", "good_id", "'5' as gold", "timestamp + 86400 as timestamp", "type", "recv_ts")
    ahead.coalesce(1).write.parquet(f"{base}/ahead")
    first = [os.path.join(base, "ahead", f) for f in os.listdir(f"{base}/ahead") if f.endswith(".parquet")]
    for some in (first, files[:2], files[2:]):
        _arrive(landing, some)
        stream_gifts.gold_windows(spark, landing, f"{base}/out", f"{base}/q", f"{base}/ck", max_files_per_trigger=1)
    found = stream_gifts.all_windows(spark, f"{base}/out")
    assert found.where("vid = 'ahead'").count() == 1
    assert_same(found.where("vid <> 'ahead'"), duck(root), streams.STREAM_BROADCAST_GOLD_WINDOWS_SQL)
    assert 0 < stream_gifts.final_windows(spark, f"{base}/out").count() <= found.count()


def _by_receipt(spark, source: str, parts: int) -> tuple[str, list[str]]:
    """The gift log as it arrives: several files in the order of receipt."""
    staging = os.path.join(tempfile.mkdtemp(prefix="received-"), "parts")
    log = spark.read.parquet(source).withColumn("_slice", F.ntile(parts).over(Window.orderBy("recv_ts")))
    log.repartition("_slice").write.partitionBy("_slice").parquet(staging)
    folders_ = [os.path.join(staging, f"_slice={part}") for part in range(1, parts + 1)]
    return tempfile.mkdtemp(prefix="landing-"), [os.path.join(d, f) for d in folders_ for f in sorted(os.listdir(d)) if f.endswith(".parquet")]


def test_each_window_is_emitted_once(spark, data_dir):
    """With restarts and a replayed batch, no window is emitted twice, changed later or missing."""
    root = f"{data_dir}/{folders()[-1]}"
    landing, files = _by_receipt(spark, f"{root}/gift_events.parquet", 6)
    base = tempfile.mkdtemp(prefix="final-windows-")
    args = (spark, landing, f"{base}/out", f"{base}/q", f"{base}/ck")
    emitted = Counter()
    for some in (files[:2], files[2:3], files[3:]):
        _arrive(landing, some)
        stream_gifts.gold_windows(*args, max_files_per_trigger=1)
        now = Counter(tuple(r) for r in stream_gifts.final_windows(spark, f"{base}/out").collect())
        assert not emitted - now and len(now) > len(emitted)
        emitted = now
    _forget_last_commit(f"{base}/ck")
    stream_gifts.gold_windows(*args, max_files_per_trigger=1)
    found = Counter(tuple(r) for r in stream_gifts.all_windows(spark, f"{base}/out").collect())
    assert Counter(tuple(r) for r in stream_gifts.final_windows(spark, f"{base}/out").collect()) == emitted
    assert not emitted - found and max(emitted.values()) == 1
    assert_same(stream_gifts.all_windows(spark, f"{base}/out"), duck(root), streams.STREAM_BROADCAST_GOLD_WINDOWS_SQL)
    # The last batch hands on only windows that gifts may still reach.
    kept = common.latest_batch(spark, f"{base}/out").where("kind = 'open'")
    assert 0 < kept.count() < sum(emitted.values()) / 10
    assert common.read_batches(spark, f"{base}/out").where("kind = 'missed'").count() == 0


def test_a_small_batch_of_edits_rewrites_its_buckets_only(spark):
    edits = [(f"u{i}", "info", "name", 1, f"n{i}", "put", 1, i) for i in range(300)]
    late = [("u7", "info", "name", 2, "new", "put", 2, 0), ("u8", None, None, 2, None, "delete_row", 2, 1)]
    caps = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    base = tempfile.mkdtemp(prefix="cell-buckets-")
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, some in enumerate((edits, late)):
        spark.createDataFrame(some, stream_cells.EDIT_SCHEMA).coalesce(1).write.parquet(f"{base}/in{i}")
        _arrive(landing, [f"{base}/in{i}/{f}" for f in os.listdir(f"{base}/in{i}") if f.endswith(".parquet")])
        stream_cells.apply_stream(spark, landing, caps, f"{base}/t", f"{base}/ck")
    written = [len([b for b in fs.children(spark, common.latest_finished(spark, f"{base}/t/state", before)[1]) if "bucket=" in b]) for before in (1, 2)]
    assert written[0] == stream_cells.LOG_BUCKETS and 1 <= written[1] <= 2
    got = Counter(tuple(r) for r in stream_cells.current_table(spark, f"{base}/t").collect())
    assert got == model([*edits, *late], {"info": 2})


def test_changed_rows_are_compacted(spark):
    folder = f"{tempfile.mkdtemp(prefix='changes-')}/out"
    totals = {}
    for batch_id in range(7):
        changed = {k: batch_id * 10 + k for k in range(batch_id % 3, 9, 3)}
        totals |= changed
        common.write_changes(spark.createDataFrame(list(changed.items()), "k int, n int"), folder, ["k"], batch_id, compact_every=3)
        assert dict(map(tuple, common.current_rows(spark, folder, ["k"]).collect())) == totals
    assert common.latest_finished(spark, f"{folder}/snapshots")[0] == 5


def test_dedup_across_batches_and_restarts(spark, data_dir):
    root = f"{data_dir}/{folders()[-1]}"
    # Split by row position, so exact repeats land in different batches.
    landing, files = _split_into_landing(spark, f"{root}/gift_events.parquet", 4, F.monotonically_increasing_id())
    base = tempfile.mkdtemp(prefix="dedup-")
    out, checkpoint = f"{base}/out", f"{base}/ck"
    _arrive(landing, files[:2])
    stream_gifts.ingest(spark, landing, out, checkpoint, dedup=True, max_files_per_trigger=1)
    _arrive(landing, files[2:])
    stream_gifts.ingest(spark, landing, out, checkpoint, dedup=True, max_files_per_trigger=1)
    table, _ = stream_gifts.ingested_tables(spark, out)
    assert_same(table, duck(root), streams.STREAM_GIFT_DEDUP_SQL)


def test_word_counts_across_batches_and_restarts(spark, data_dir):
    from brightwell.streaming import words as stream_words

    root = f"{data_dir}/{folders()[-1]}"
    landing, files = _split_into_landing(spark, f"{root}/word_lines.parquet", 3, F.monotonically_increasing_id())
    base = tempfile.mkdtemp(prefix="words-")
    _arrive(landing, files[:1])
    stream_words.word_counts(spark, landing, f"{base}/out", f"{base}/ck")
    _arrive(landing, files[1:])
    stream_words.word_counts(spark, landing, f"{base}/out", f"{base}/ck", max_files_per_trigger=1)
    assert_same(stream_words.current_counts(spark, f"{base}/out"), duck(root), words.WORD_COUNT_SPACE_SQL)


def _forget_last_commit(checkpoint: str) -> None:
    # Simulate a crash after the sink wrote a batch but before the batch was
    # committed: the restart must replay that batch.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_count_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    landing, files = _split_into_landing(spark, f"{root}/gift_events.parquet", 2, "uid")
    _arrive(landing, files)
    base = tempfile.mkdtemp(prefix="replay-")
    out, checkpoint = f"{base}/out", f"{base}/ck"
    stream_gifts.ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    _forget_last_commit(checkpoint)
    stream_gifts.ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    attempts = [a for b in os.listdir(out) for a in os.listdir(os.path.join(out, b)) if a.startswith("attempt=")]
    assert len(attempts) > len(os.listdir(out))
    table, _ = stream_gifts.ingested_tables(spark, out)
    assert_same(table, duck(root), gifts.GIFT_LOG_LOAD_SQL)


def test_replayed_cell_batches_apply_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    landing, files = _split_into_landing(spark, f"{root}/cell_edits.parquet", 2, "batch_id")
    _arrive(landing, files)
    caps = spark.read.parquet(f"{root}/family_caps.parquet")
    base = tempfile.mkdtemp(prefix="cell-replay-")
    stream_cells.apply_stream(spark, landing, caps, f"{base}/t", f"{base}/ck", max_files_per_trigger=1)
    _forget_last_commit(f"{base}/ck")
    stream_cells.apply_stream(spark, landing, caps, f"{base}/t", f"{base}/ck", max_files_per_trigger=1)
    got = Counter(tuple(r) for r in stream_cells.current_table(spark, f"{base}/t").collect())
    edits = [tuple(r) for r in spark.read.parquet(f"{root}/cell_edits.parquet").select(*EDIT_SCHEMA_COLS).collect()]
    assert got == model(edits, {r.family: r.max_versions for r in caps.collect()})


def test_bounded_dedup_state_on_arrival_order(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    staging = os.path.join(tempfile.mkdtemp(prefix="dedup-src-"), "parts")
    gifts_df = spark.read.parquet(f"{root}/gift_events.parquet")
    gifts_df.withColumn("_slice", F.ntile(3).over(Window.orderBy("recv_ts"))).write.partitionBy("_slice").parquet(staging)
    landing = tempfile.mkdtemp(prefix="dedup-arrivals-")
    base = tempfile.mkdtemp(prefix="dedup-bounded-")
    for part in range(1, 4):
        folder = os.path.join(staging, f"_slice={part}")
        _arrive(landing, [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")])
        stream_gifts.ingest(spark, landing, f"{base}/out", f"{base}/ck", dedup=True)
    table, _ = stream_gifts.ingested_tables(spark, f"{base}/out")
    assert_same(table, duck(root), streams.STREAM_GIFT_DEDUP_SQL)
