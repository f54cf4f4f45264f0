"""The cell store against a one-edit-at-a-time model, plus worked cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brightwell.operators import cells as c
from brightwell.plans import cells as plans
from tests.compare import assert_same, duck, folders
from tests.test_plans import final_plan

EDIT_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value string, op string, batch_id bigint, seq bigint"


def model(edits, caps):
    """Apply edits one at a time in (batch_id, seq) order; return cell rows."""
    table: dict[tuple, dict[int, str]] = {}
    once = {(e[6], e[7]): e for e in edits}
    for row_key, family, qualifier, ts, value, op, _b, _s in sorted(once.values(), key=lambda e: (e[6], e[7])):
        if op == "delete_row":
            for cell in [k for k in table if k[0] == row_key]:
                del table[cell]
            continue
        if family not in caps:
            continue
        cell = (row_key, family, qualifier)
        versions = table.setdefault(cell, {})
        if op == "put":
            versions[ts] = value
            while len(versions) > caps[family]:
                del versions[min(versions)]
        elif op == "delete" and versions:
            del versions[max(versions)]
    return Counter((k[0], k[1], k[2], ts, v) for k, vs in table.items() for ts, v in vs.items())


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", folders())
def test_apply_edits_matches_model(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    edits, caps = plans._tables(spark, root)
    cap_map = {r.family: r.max_versions for r in caps.collect()}
    want = model([tuple(r) for r in edits.select(*EDIT_SCHEMA_COLS).collect()], cap_map)
    table, quarantine = c.apply_edits(edits, caps)
    assert _rows(table.select(*c.CELL_COLUMNS)) == want
    assert quarantine.where(F.col("family").isin(*cap_map)).count() == 0


EDIT_SCHEMA_COLS = ["row_key", "family", "qualifier", "ts", "value", "op", "batch_id", "seq"]

_edit = st.tuples(
    st.sampled_from(["a", "b"]),
    st.sampled_from(["info", "level", "misc"]),
    st.sampled_from(["x", "y"]),
    st.integers(0, 6),
    st.sampled_from(["", "v1", "v2"]),
    st.sampled_from(["put", "put", "put", "delete", "delete_row"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_edit, max_size=30))
def test_random_edit_sequences(spark, raw):
    edits = []
    for i, (rk, fam, q, ts, v, op) in enumerate(raw):
        if op == "delete_row":
            edits.append((rk, None, None, ts, None, op, i // 7, i))
        else:
            edits.append((rk, fam, q, ts, v if op == "put" else None, op, i // 7, i))
    # Deliver every third edit twice: copies share (batch_id, seq).
    edits += edits[::3]
    caps_rows = [("info", 3), ("level", 2)]
    df = spark.createDataFrame(edits, EDIT_SCHEMA)
    caps = spark.createDataFrame(caps_rows, "family string, max_versions int")
    table, _ = c.apply_edits(df, caps)
    assert _rows(table) == model(edits, dict(caps_rows))


def test_cell_of_alternating_puts_and_deletes(spark):
    n = 200_000
    order = F.col("id")
    edits = spark.range(n + 1).select(
        F.lit("busy").alias("row_key"),
        F.lit("info").alias("family"),
        F.lit("state").alias("qualifier"),
        order.alias("ts"),
        order.cast("string").alias("value"),
        F.when(order % 2 == 0, "put").otherwise("delete").alias("op"),
        F.floor(order / 1000).alias("batch_id"),
        order.alias("seq"),
    )
    caps = spark.createDataFrame([("info", 3)], "family string, max_versions int")
    assert _rows(c.apply_edits(edits, caps)[0]) == {("busy", "info", "state", n, str(n)): 1}


def many_rows(more=()):
    """Edits of 300 rows of equal size in three batches; every seventh row is deleted in the second."""
    edits = [(f"r{i}", "info", "x", batch, f"v{batch}", "put", batch, i) for i in range(300) for batch in (1, 2, 3)]
    return edits + [(f"r{i}", None, None, 2, None, "delete_row", 2, 1000 + i) for i in range(0, 300, 7)] + list(more)


def test_usual_rows_of_a_whole_log_are_shuffled_once(spark):
    caps = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    edits = many_rows()
    keyless = [(None, "info", "x", 1, "a", "put", 1, 5000), (None, None, None, 2, None, "delete_row", 2, 5001)]
    table, _ = c.apply_edits(spark.createDataFrame(edits + keyless, EDIT_SCHEMA), caps, by_row=True)
    assert _rows(table) == model(edits, {"info": 2})
    assert final_plan(table).count("Exchange hashpartitioning") == 1


def test_busy_row_among_usual_ones(spark):
    draw = random.Random(5)
    busy = []
    for i in range(600):
        op = draw.choice(["put"] * 12 + ["delete"] * 6 + ["delete_row"])
        cell = (None, None) if op == "delete_row" else ("info", draw.choice(["x", "y", None]))
        busy.append(("busy", *cell, draw.randrange(9), str(i) if op == "put" else None, op, 1 + i // 60, 2000 + i))
    edits = many_rows(busy + busy[::5])
    caps = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    table, _ = c.apply_edits(spark.createDataFrame(edits, EDIT_SCHEMA), caps, by_row=True)
    assert _rows(table) == model(edits, {"info": 2})
    assert "WindowGroupLimit" in final_plan(table)


def test_retain_versions_matches_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same(plans.cells_retain_versions(spark, root), duck(root), plans.CELLS_RETAIN_VERSIONS_SQL)
    assert_same(plans.cells_put(spark, root), duck(root), plans.CELLS_PUT_SQL)


def _one_row_history(spark):
    caps = spark.createDataFrame([("info", 3), ("level", 2)], "family string, max_versions int")
    puts = [
        ("r1", "info", "age", 1, "18", "put", 1, 1),
        ("r1", "info", "sex", 1, "f", "put", 1, 2),
        ("r1", "level", "class", 1, "c1", "put", 1, 3),
        ("r1", "info", "age", 2, "19", "put", 2, 1),
        ("r1", "info", "age", 3, "20", "put", 3, 1),
    ]
    table, _ = c.apply_edits(spark.createDataFrame(puts, EDIT_SCHEMA), caps)
    return table, caps


def test_history_and_delete_latest(spark):
    table, caps = _one_row_history(spark)
    versions = c.get_versions(table, caps, "info", "age", 5).orderBy("version").collect()
    assert [(v.version, v.value) for v in versions] == [(1, "20"), (2, "19"), (3, "18")]
    assert [tuple(r) for r in c.get_value(table, "info", "age").collect()] == [("r1", "20")]
    after = c.delete_latest(table, "info", "age")
    assert [tuple(r) for r in c.get_value(after, "info", "age").collect()] == [("r1", "19")]
    assert c.delete_rows(after, c.key_frame(spark, ["r1"])).count() == 0


def test_four_puts_cap_three_then_delete(spark):
    caps = spark.createDataFrame([("info", 3)], "family string, max_versions int")
    edits = [("r", "info", "q", t, f"v{t}", "put", 1, t) for t in (1, 2, 3, 4)]
    edits.append(("r", "info", "q", 9, None, "delete", 2, 0))
    table, _ = c.apply_edits(spark.createDataFrame(edits, EDIT_SCHEMA), caps)
    assert sorted(r.ts for r in table.collect()) == [2, 3]


def test_scan_is_bytewise_and_half_open(spark):
    keys = ["a", "b", "c", "d", "d1", "e", "f", "g", "9", "10"]
    table = spark.createDataFrame([(k, "info", "q", 1, "v") for k in keys], c.CELL_SCHEMA)
    got = sorted(r.row_key for r in c.scan(table, "a", "f", F.col("row_key") <= F.lit("d")).collect())
    assert got == ["a", "b", "c", "d"]
    assert sorted(r.row_key for r in c.scan(table, None, "9").collect()) == ["10"]
    assert c.get_rows(table, c.key_frame(spark, ["zz"])).count() == 0


def test_range_scan_pushes_key_filter(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/cell_edits.parquet").select(*c.CELL_COLUMNS)
    plan = c.scan(table, "u1", "u2")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_key), GreaterThanOrEqual(row_key,u1), LessThan(row_key,u2)]" in plan


def test_import_lines_rules(spark):
    lines = spark.createDataFrame(
        [
            ("a\tinfo\tname\tx",),
            ("a\tinfo\tname\ty",),
            ("b\tinfo\tname\t",),
            ("c\tinfo\tname\tv\textra",),
            ("d\tinfo\tname\tv\t",),
            ("e\tmisc\tname\tv",),
            ("f info name v",),
            ("g\tinfo\tname\tv\r",),
        ],
        "value string",
    )
    caps = spark.createDataFrame([("info", 3)], "family string, max_versions int")
    cells, quarantine = c.import_cells(lines, caps, 7)
    got = sorted((r.row_key, r.value, r.ts) for r in cells.collect())
    assert got == [("a", "y", 7), ("d", "v", 7), ("g", "v\r", 7)]
    assert [r.row_key for r in quarantine.collect()] == ["e"]


def test_create_and_drop_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    caps = {tuple(r) for r in plans.cells_create_table(spark, root).collect()}
    assert caps == {("info", 3), ("level", 2)}
    row = plans.cells_drop_table(spark, root).collect()[0]
    assert row.cells_before > 0 and row.exists_after is False


def test_dropped_table_is_made_with_one_shuffle(spark, tmp_path):
    root, edits = str(tmp_path), many_rows()
    spark.createDataFrame(edits, EDIT_SCHEMA).write.parquet(f"{root}/cell_edits.parquet")
    spark.createDataFrame([("info", 2)], "family string, max_versions int").write.parquet(f"{root}/family_caps.parquet")
    assert final_plan(plans._state(spark, root)[0]).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in plans.cells_drop_table(spark, root).collect()] == [(sum(model(edits, {"info": 2}).values()), False)]


@pytest.mark.parametrize("folder", folders())
def test_quarantines(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(plans.cells_quarantine(spark, root), duck(root), plans.CELLS_QUARANTINE_SQL)
    assert_same(plans.import_quarantine(spark, root), duck(root), plans.IMPORT_QUARANTINE_SQL)


def test_bulk_load_files_hold_sorted_disjoint_key_ranges(spark, data_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    root = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{root}/import_lines.parquet")
    caps = spark.read.parquet(f"{root}/family_caps.parquet")
    cells, _ = c.import_cells(lines, caps, 1)
    out = str(tmp_path / "bulk")
    c.bulk_layout(cells, 6).write.parquet(out)
    c.bulk_layout(cells, 6).write.mode("overwrite").parquet(out)
    ranges = []
    for path in sorted(glob.glob(f"{out}/*.parquet")):
        keys = [k.encode() for k in pq.read_table(path, columns=["row_key"]).column(0).to_pylist()]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(out).count() == cells.count()


def test_merge_imported_cells_into_existing_table(spark):
    caps = spark.createDataFrame([("info", 2)], "family string, max_versions int")
    base = spark.createDataFrame([("r", "info", "q", 1, "a"), ("r", "info", "q", 2, "b")], c.CELL_SCHEMA)
    new = spark.createDataFrame([("r", "info", "q", 3, "c"), ("s", "info", "q", 3, "d")], c.CELL_SCHEMA)
    merged = sorted(tuple(r) for r in c.merge_cells(base, new, caps).collect())
    assert merged == [("r", "info", "q", 2, "b"), ("r", "info", "q", 3, "c"), ("s", "info", "q", 3, "d")]
    assert sorted(tuple(r) for r in c.merge_cells(None, new, caps).collect()) == sorted(tuple(r) for r in new.collect())


def test_row_key_filter_comparisons(spark):
    keys = ["u1", "u10", "u2", "u3", "u9"]
    table = spark.createDataFrame([(k, "info", "q", 1, "v") for k in keys], c.CELL_SCHEMA)
    got = {op: sorted(r.row_key for r in c.scan(table, row_filter=c.row_key_filter(op, "u2")).collect()) for op in c.ROW_KEY_COMPARISONS}
    assert got == {
        "<": ["u1", "u10"],
        "<=": ["u1", "u10", "u2"],
        "=": ["u2"],
        "!=": ["u1", "u10", "u3", "u9"],
        ">=": ["u2", "u3", "u9"],
        ">": ["u3", "u9"],
    }
    with pytest.raises(ValueError):
        c.row_key_filter("~", "u2")


def test_changing_a_cap(spark):
    from brightwell.sources import catalog

    caps = spark.createDataFrame([("info", 3), ("level", 2)], "family string, max_versions int")
    catalog.create_cell_table(spark, "cap_change", caps)
    smaller = spark.createDataFrame([("info", 1), ("level", 2)], "family string, max_versions int")
    catalog.set_cell_table_caps(spark, "cap_change", smaller)
    assert {tuple(r) for r in catalog.cell_table_caps(spark, "cap_change").collect()} == {("info", 1), ("level", 2)}
    table, _ = _one_row_history(spark)
    trimmed = sorted((r.qualifier, r.ts) for r in c.trim_to_caps(table, smaller).collect())
    assert trimmed == [("age", 3), ("class", 1), ("sex", 1)]


SQL_CASES = [
    (plans.cells_apply_edits, plans.CELLS_APPLY_EDITS_SQL),
    (plans.cells_get_row, plans.CELLS_GET_ROW_SQL),
    (plans.cells_get_columns, plans.CELLS_GET_COLUMNS_SQL),
    (plans.cells_get_value, plans.CELLS_GET_VALUE_SQL),
    (plans.cells_get_versions, plans.CELLS_GET_VERSIONS_SQL),
    (plans.cells_delete_row, plans.CELLS_DELETE_ROW_SQL),
    (plans.cells_delete_latest, plans.CELLS_DELETE_LATEST_SQL),
    (plans.cells_range_scan, plans.CELLS_RANGE_SCAN_SQL),
    (plans.cells_row_filter, plans.CELLS_ROW_FILTER_SQL),
    (plans.cells_drop_table, plans.CELLS_DROP_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", folders())
def test_cell_jobs_match_expected_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_scan_versions_keeps_every_retained_version(spark):
    table, _ = _one_row_history(spark)
    rows = sorted((r.qualifier, r.ts) for r in c.scan_versions(table, "r", "s").collect())
    assert rows == [("age", 1), ("age", 2), ("age", 3), ("class", 1), ("sex", 1)]
    assert c.scan_versions(table, "s").count() == 0
