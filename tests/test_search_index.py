"""The search index against a plain Python count, and look-ups that read only a part of it."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from brightwell import workspace
from brightwell.operators import search_index
from brightwell.plans import files
from tests.compare import folders
from tests.test_files import expected_records

FILES = "dir string, name string, content string"


def expected_index(records):
    counts = Counter((word, d, n) for d, n, text in records for word in re.split(r"[\t\r\n]+", text) if word)
    found_in = Counter(word for word, _, _ in counts)
    return {k: (k, n, n * math.log(len(records) / found_in[k[0]])) for k, n in counts.items()}


def check(rows, records):
    want = expected_index(records)
    assert len(rows) == len(want)
    for r in rows:
        _, count, weight = want[(r["word"], r["dir"], r["name"])]
        assert r["count"] == count and r["weight"] == pytest.approx(weight, abs=1e-9)


@pytest.mark.parametrize("folder", folders())
def test_index_of_the_landing_area(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    check(files.small_files_search_index(spark, root).collect(), expected_records(root))


def test_a_look_up_reads_one_bucket(spark):
    records = [("d", f"f{i}", f"all\tw{i}\n w {i % 7}\t\tÜ\r\nall") for i in range(50)] + [("d", "blank", "\t\n")]
    folder = workspace.new_dir(spark, "index")
    search_index.build_index(spark.createDataFrame(records, FILES), folder, buckets=16)
    every_file = search_index.read_index(spark, folder).inputFiles()
    for word in ("all", "w7", "Ü", " w 3", "unknown"):
        found = search_index.look_up(spark, folder, word)
        assert {r["name"] for r in found.collect()} == {n for _, n, text in records if word in re.split(r"[\t\r\n]+", text)}
        scan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in scan and "EqualTo(word," in scan, scan
        read = {row[0] for row in found.selectExpr("input_file_name()").distinct().collect()}
        assert len(read) <= 1 < len(every_file)


def test_no_files(spark):
    folder = workspace.new_dir(spark, "index")
    search_index.build_index(spark.createDataFrame([], FILES), folder)
    with pytest.raises(FileNotFoundError):
        search_index.read_index(spark, folder + "-none")
