"""Small-file scan and container round trips against a plain Python reading."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from brightwell import workspace
from brightwell.plans import files
from brightwell.sources import containers
from tests.compare import folders


def expected_records(root: str) -> list[tuple[str, str, str]]:
    rows = duckdb.connect().execute(f"SELECT path, length, content FROM read_parquet('{root}/small_files.parquet')").fetchall()
    out = []
    for path, length, content in rows:
        directory, name = path.rsplit("/", 1)
        if name.startswith(("_", ".")) or length == 0:
            continue
        out.append((directory, name, bytes(content).decode("utf-8", "replace")))
    return out


def java_split(text: str, delimiter: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("folder", folders())
def test_scan_and_sequencefile_round_trip(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = Counter(expected_records(root))
    assert Counter(tuple(r) for r in files.small_files_scan(spark, root).collect()) == want
    assert Counter(tuple(r) for r in files.sequencefile_pack(spark, root).collect()) == want
    assert Counter(tuple(r) for r in files.sequencefile_scan(spark, root).collect()) == Counter((n, c) for _, n, c in want)


@pytest.mark.parametrize("folder", folders())
def test_mapfile_round_trip_is_sorted(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    records = expected_records(root)
    by_dir: dict[str, list[str]] = {}
    for d, n, _ in records:
        by_dir.setdefault(d, []).append(n)
    pos = {(d, n): i + 1 for d, names in by_dir.items() for i, n in enumerate(sorted(names, key=lambda s: s.encode()))}
    want = Counter((d, n, c, pos[(d, n)]) for d, n, c in records)
    assert Counter(tuple(r) for r in files.mapfile_pack(spark, root).collect()) == want


def test_mapfile_keys_strictly_ascending(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = files._packed_map_files(spark, root)
    sc = spark.sparkContext
    for token in containers._container_dirs(spark, out):
        keys = [k.encode() for k in sc.sequenceFile(f"{out}/{token}/data", containers.TEXT, containers.TEXT).keys().collect()]
        assert all(a < b for a, b in zip(keys, keys[1:]))


def test_mapfile_orders_by_bytes(spark):
    records = spark.createDataFrame(
        [("d", "f2", "x"), ("d", "f10", "y"), ("d", "f1", "z"), ("e", "b c.txt", "w")], "dir string, name string, content string"
    )
    out = workspace.new_dir(spark, "mapfile-order")
    containers.pack_map_files(records, out)
    got = sorted((r.dir, r.pos, r.name) for r in containers.scan_map_files(spark, out).collect())
    assert got == [("d", 1, "f1"), ("d", 2, "f10"), ("d", 3, "f2"), ("e", 1, "b c.txt")]


@pytest.mark.parametrize("folder", folders())
def test_word_count_packed(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = Counter(t for _, _, c in expected_records(root) for t in java_split(c, "\t"))
    got = {r.word: r["count"] for r in files.word_count_packed(spark, root).collect()}
    assert got == dict(want)
