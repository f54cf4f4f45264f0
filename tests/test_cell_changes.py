"""The change feed against a table that takes one edit at a time, and its uses."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brightwell.operators import cells as c
from brightwell.operators.cell_changes import change_feed, followed
from brightwell.plans import cells as plans
from tests.compare import assert_same, duck, folders
from tests.test_cells import EDIT_SCHEMA, EDIT_SCHEMA_COLS, many_rows
from tests.test_plans import final_plan


def latest(table):
    return {cell: max(versions.items()) for cell, versions in table.items() if versions}


def expected_feed(edits, caps):
    """Compare the latest cells before and after each batch of edits."""
    once = {(e[6], e[7]): e for e in edits}
    table: dict[tuple, dict[int, str]] = {}
    feed, shown = Counter(), {}
    for batch in sorted({e[6] for e in edits}):
        for row_key, family, qualifier, ts, value, op, *_ in (once[k] for k in sorted(once) if k[0] == batch):
            if op == "delete_row":
                table = {cell: v for cell, v in table.items() if cell[0] != row_key}
            elif family in caps:
                versions = table.setdefault((row_key, family, qualifier), {})
                if op == "put":
                    versions[ts] = value
                    if len(versions) > caps[family]:
                        del versions[min(versions)]
                elif versions:
                    del versions[max(versions)]
        now = latest(table)
        for cell in shown.keys() | now.keys():
            old, new = shown.get(cell), now.get(cell)
            if old != new:
                change = "insert" if old is None else "delete" if new is None else "update"
                feed[(batch, *cell, change, *(new or (None, None)), *(old or (None, None)))] += 1
        shown = now
    return feed


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", folders())
def test_feed_and_its_follower(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    edits, caps = plans._tables(spark, root)
    feed = plans.cells_change_feed(spark, root)
    want = expected_feed([tuple(r) for r in edits.select(*EDIT_SCHEMA_COLS).collect()], {r.family: r.max_versions for r in caps.collect()})
    assert rows(feed) == want
    assert rows(followed(feed)) == rows(c.latest(c.apply_edits(edits, caps)[0]))


_edit = st.tuples(
    st.sampled_from(["a", "b"]),
    st.sampled_from(["info", "level", "misc"]),
    st.sampled_from(["x", None]),
    st.integers(0, 5),
    st.sampled_from(["", "v1", None]),
    st.sampled_from(["put", "put", "put", "delete", "delete_row"]),
    st.integers(1, 5),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_edit, min_size=1, max_size=40))
def test_random_batches(spark, raw):
    edits = [(r, f, q, ts, v if op == "put" else None, op, batch, i) for i, (r, f, q, ts, v, op, batch) in enumerate(raw)]
    edits += edits[:2]
    caps = spark.createDataFrame([("info", 2), ("level", 1)], "family string, max_versions int")
    got = rows(change_feed(spark.createDataFrame(edits, EDIT_SCHEMA), caps))
    assert got == expected_feed(edits, {"info": 2, "level": 1})


def test_rows_of_usual_size_are_shuffled_once(spark):
    caps = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    edits = many_rows()
    feed = change_feed(spark.createDataFrame(edits, EDIT_SCHEMA), caps)
    assert rows(feed) == expected_feed(edits, {"info": 2})
    assert final_plan(feed).count("Exchange hashpartitioning") == 1


def test_row_delete_without_a_key_deletes_nothing(spark):
    caps = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    keyless = [(None, "info", "x", 1, "a", "put", 1, 5000), (None, None, None, 2, None, "delete_row", 2, 5001), (None, "info", "x", 3, "b", "put", 3, 5002)]
    feed = change_feed(spark.createDataFrame(many_rows(keyless), EDIT_SCHEMA), caps)
    assert rows(feed.where("row_key is null")) == Counter(
        [(1, None, "info", "x", "insert", 1, "a", None, None), (3, None, "info", "x", "update", 3, "b", 1, "a")]
    )


@pytest.mark.parametrize("folder", folders())
def test_version_scan_and_export(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(plans.cells_scan_versions(spark, root), duck(root), plans.CELLS_SCAN_VERSIONS_SQL, c.CELL_COLUMNS)
    assert_same(plans.cells_export_table(spark, root), duck(root), plans.CELLS_EXPORT_TABLE_SQL, ["row_key", "info", "level"])


def test_exported_maps_keep_nulls_and_empty_families(spark):
    cells = [("r", "info", "b", 2, None), ("r", "info", "b", 1, "old"), ("r", "info", "a", 1, ""), ("r", "info", None, 1, "x"), ("s", "level", None, 1, "x")]
    table = spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts bigint, value string")
    assert [tuple(r) for r in c.family_maps(table, ["info", "level"]).collect()] == [("r", {"a": "", "b": None}, {})]
