"""Edge cases of the jobs' semantic choices, on small rows built here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brightwell.functions import require_int32
from brightwell.operators import gifts as g
from brightwell.operators import words as w
from brightwell.operators.ranking import top_n_per_group
from brightwell.plans import files
from brightwell.plans import words as word_plans
from brightwell.sources import containers
from brightwell.sources.logs import BROADCAST_SCHEMA, GIFT_SCHEMA
from brightwell.sources.small_files import small_file_records


def test_top_n_shorter_group_and_tie_at_cut(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 9, 1)], "g string, id int, v int"
    )
    got = sorted(
        (r.g, r.rank, r.id) for r in top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 1).collect()
    )
    assert got == [("a", 1, 1), ("b", 1, 9)]
    two = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2)
    assert sorted((r.g, r.id) for r in two.collect()) == [("a", 1), ("a", 2), ("b", 9)]


def test_repeated_broadcast_counts_twice_and_null_vids(spark):
    videos = spark.createDataFrame(
        [("s", "v", "A", "1", "0", "1", 1, "0", "video_info")] * 2 + [("t", None, "B", "1", "0", "1", 1, "0", "video_info")],
        BROADCAST_SCHEMA,
    )
    gifts = spark.createDataFrame(
        [("x", "v", "1", "5", 1, "gift_record", None), ("x", None, "1", "7", 1, "gift_record", None), ("x", "nobody", "1", "9", 1, "gift_record", None)],
        GIFT_SCHEMA,
    )
    valid = g.valid_gifts(gifts)
    assert g.gift_broadcast_pairs(valid, videos).count() == 2
    assert g.gift_broadcast_pairs(valid, videos, null_safe=True).count() == 3
    assert [tuple(r) for r in g.streamer_gold_by_area(valid, videos).collect()] == [("s", "A", 10)]


def test_gifts_on_two_days_both_count(spark):
    videos = spark.createDataFrame([("s", "v", "A", "1", "0", "1", 1, "0", "video_info")], BROADCAST_SCHEMA)
    gifts = spark.createDataFrame(
        [("x", "v", "1", "5", 0, "gift_record", None), ("x", "v", "1", "6", 86400 * 3, "gift_record", None)], GIFT_SCHEMA
    )
    assert g.top_streamers_by_area(g.valid_gifts(gifts), videos).collect()[0].top_n == "s:11"
    daily = g.daily_top_streamers_by_area(g.valid_gifts(gifts), videos).orderBy("day").collect()
    assert [(str(r.day), r.top_n) for r in daily] == [("1970-01-01", "s:5"), ("1970-01-04", "s:6")]


def test_strict_parse_fails_the_job(spark):
    ok = spark.createDataFrame([("+7",)], "v string").select(require_int32(F.col("v"))).collect()[0][0]
    assert ok == 7
    with pytest.raises(Exception, match="not a 32-bit integer"):
        spark.createDataFrame([(" 10",)], "v string").select(require_int32(F.col("v"), "gold")).collect()


def test_packed_content_keeps_newlines_in_tokens(spark, tmp_path):
    records = spark.createDataFrame([("d", "f", "a\tb\nc")], "dir string, name string, content string")
    packed = str(tmp_path / "packed")
    containers.pack_sequence_files(records, packed)
    whole = {r.word: r["count"] for r in files.count_packed_words(spark, packed, str(tmp_path / "o1")).collect()}
    assert whole == {"a": 1, "b\nc": 1}
    by_line = {r.word: r["count"] for r in files.count_packed_words(spark, packed, str(tmp_path / "o2"), split_lines=True).collect()}
    assert by_line == {"a": 1, "b": 1, "c": 1}


def test_small_file_rules(spark):
    # Made-up landing files for the test, including an invalid UTF-8 byte.
    rows = [
        ("file:/l/day=1/a.txt", 0, bytearray(b"")),
        ("file:/l/day=1/_h.txt", 2, bytearray(b"hi")),
        ("file:/l/day=1/.h.txt", 2, bytearray(b"hi")),
        ("file:/l/day=1/b c.txt", 3, bytearray(b"x\r\n")),
        ("file:/l/day=1/bad.log", 2, bytearray(b"a\xff")),
    ]
    df = spark.createDataFrame(rows, "path string, length bigint, content binary")
    got = sorted(tuple(r) for r in small_file_records(df).collect())
    assert got == [("file:/l/day=1", "b c.txt", "x\r\n"), ("file:/l/day=1", "bad.log", "a�")]
    assert len(small_file_records(df, keep_empty=True).collect()) == 3


def test_tab_word_count_output(spark, tmp_path):
    lines = ["fig\tplum\tfig", "plum", "apple\tfig\tZoo"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert w.total_line_length(df).collect()[0].total == 29
    out = str(tmp_path / "wc")
    word_plans.count_tab_words(spark, df, out).collect()
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = b"".join(open(os.path.join(out, f), "rb").read() for f in parts)
    assert text == b"Zoo\t1\napple\t1\nfig\t3\nplum\t2\n"
    with pytest.raises(Exception):
        word_plans.count_tab_words(spark, df, out)


def test_word_count_command_needs_two_paths(capsys):
    assert word_plans.main(["only-one"]) == 2
    assert "usage" in capsys.readouterr().err


def test_cluster_settings_follow_the_task_slots():
    from brightwell.settings import cluster_settings

    big = cluster_settings(1000, 4)
    small = cluster_settings(2, 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 12000
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_checkpoint_is_reused_after_a_restart(spark, tmp_path):
    from brightwell.operators import materialize

    folder = str(tmp_path / "ck")
    first = spark.createDataFrame([("a",), ("b",)], "value string")
    assert sorted(r.value for r in materialize.reusable_checkpoint(first, folder).collect()) == ["a", "b"]
    other = spark.createDataFrame([("z",)], "value string")
    assert sorted(r.value for r in materialize.reusable_checkpoint(other, folder).collect()) == ["a", "b"]


def test_bulk_load_rerun_replaces_output(spark, tmp_path):
    from brightwell.plans import cells as cell_plans

    caps = spark.createDataFrame([("info", 3)], "family string, max_versions int")
    lines = spark.createDataFrame([("r1\tinfo\tq\tv",), ("r2\tinfo\tq\tw",)], "value string")
    folder = str(tmp_path / "bulk")
    cell_plans.bulk_load(spark, lines, caps, folder, 1)
    again = cell_plans.bulk_load(spark, lines.limit(1), caps, folder, 2)
    assert [(r.row_key, r.ts) for r in again.collect()] == [("r1", 2)]


def test_word_count_command_end_to_end(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("b\ta\tb\nc\n")
    out = str(tmp_path / "out")
    assert word_plans.main([str(src), out]) == 0
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = b"".join(open(os.path.join(out, f), "rb").read() for f in parts)
    assert text == b"a\t1\nb\t2\nc\t1\n"
    with pytest.raises(Exception):
        word_plans.main([str(src), out])
