"""Readers and containers on inputs written by the tests themselves."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brightwell.sources import containers
from brightwell.sources.text import read_json_lines, read_text_lines

_name = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="/"), min_size=1, max_size=8)
_content = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.tuples(st.sampled_from(["file:/l/day=1", "file:/l/day=2", "file:/l/é x"]), _name), _content, min_size=1, max_size=12))
def test_containers_round_trip(spark, tmp_path_factory, files):
    records = [(d, n, c) for (d, n), c in files.items()]
    df = spark.createDataFrame(records, "dir string, name string, content string")
    base = str(tmp_path_factory.mktemp("packed"))
    containers.pack_sequence_files(df, f"{base}/seq")
    got = Counter(tuple(r) for r in containers.scan_sequence_files(spark, f"{base}/seq", with_dir=True).collect())
    assert got == Counter(records)
    containers.pack_map_files(df, f"{base}/map")
    rows = containers.scan_map_files(spark, f"{base}/map").collect()
    assert Counter((r.dir, r.name, r.content) for r in rows) == Counter(records)
    for d in {d for d, _, _ in records}:
        names = sorted((n for dd, n, _ in records if dd == d), key=lambda s: s.encode())
        assert [r.name for r in sorted((r for r in rows if r.dir == d), key=lambda r: r.pos)] == names


def test_text_lines_keep_inner_carriage_returns(spark, tmp_path):
    path = tmp_path / "in.txt"
    path.write_bytes(b"a b\r\nc\rd\n\n  \nlast")
    lines = read_text_lines(spark, str(path), min_partitions=3)
    assert lines.rdd.getNumPartitions() >= 3
    assert sorted(r.value for r in lines.collect()) == sorted(["a b", "c\rd", "", "  ", "last"])


def test_json_lines_infer_sorted_columns(spark, tmp_path):
    folder = tmp_path / "json"
    os.makedirs(folder)
    # Made-up student records for the test.
    (folder / "part.json").write_text('{"name":"a","age":19,"sex":"f"}\n{"name":" b","age":null,"sex":null}\n')
    df = read_json_lines(spark, str(folder))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("age", "bigint"), ("name", "string"), ("sex", "string")]
    assert sorted((r.name, r.age) for r in df.collect()) == [(" b", None), ("a", 19)]


def test_scan_small_files_from_a_folder(spark, tmp_path):
    from brightwell.sources.small_files import scan_small_files

    # Made-up landing files for the test, one with an invalid UTF-8 byte.
    day = tmp_path / "landing" / "day=2026-03-01"
    day.mkdir(parents=True)
    (day / "a.txt").write_bytes(b"w1\tw2\r\nw3\n")
    (day / "b c.log").write_bytes(b"x\xffy")
    (day / "empty.txt").write_bytes(b"")
    (day / "_hidden.txt").write_bytes(b"h")
    (day / ".dot.txt").write_bytes(b"d")
    got = sorted((r.name, r.content) for r in scan_small_files(spark, str(tmp_path / "landing")).collect())
    assert got == [("a.txt", "w1\tw2\r\nw3\n"), ("b c.log", "x�y")]
    dirs = {r.dir for r in scan_small_files(spark, str(tmp_path / "landing")).collect()}
    assert len(dirs) == 1 and dirs.pop().endswith("/landing/day=2026-03-01")
    kept = sorted(r.name for r in scan_small_files(spark, str(tmp_path / "landing"), keep_empty=True).collect())
    assert kept == ["a.txt", "b c.log", "empty.txt"]
