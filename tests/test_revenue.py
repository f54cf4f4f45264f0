"""Revenue jobs, cell regions and report cards against SQL, their laws and brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from brightwell import workspace
from brightwell.operators import cell_regions, revenue
from brightwell.operators import cells as c
from brightwell.operators.report_cards import report_cards
from brightwell.plans import cells, gifts, scores
from brightwell.plans import revenue as plans
from tests.compare import assert_same, duck, folders

JOBS = [
    (plans.area_report_reconciliation, plans.AREA_REPORT_RECONCILIATION_SQL),
    (plans.gift_gold_cube, plans.GIFT_GOLD_CUBE_SQL),
    (plans.sender_value_segments, plans.SENDER_VALUE_SEGMENTS_SQL),
    (cells.cells_rebalance_regions, cells.CELLS_REBALANCE_REGIONS_SQL),
    (scores.student_report_cards, scores.STUDENT_REPORT_CARDS_SQL),
]


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_reconciliation_accounts_for_every_gift(spark, sf001):
    sums = plans.area_report_reconciliation(spark, sf001).agg(F.sum("gifts"), F.sum("reported_gold")).first()
    log = spark.read.parquet(f"{sf001}/gift_events.parquet").count()
    reported = gifts.streamer_gold_by_area(spark, sf001).agg(F.sum("gold_sum")).first()[0]
    assert tuple(sums) == (log, reported)


def test_cube_deals_senders_over_all_tasks(spark, sf001):
    """Merged into few tasks, the sums of all senders would fill their memory."""
    plan = plans.gift_gold_cube(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\), (\w+)", plan)
    assert {kind for keys, kind in shuffles if "uid#" in keys} == {"REPARTITION_BY_NUM"}


def test_cube_counts_senders_once(spark):
    """One sender over two days, items and areas; a broadcast without an area; made-up rows."""
    log = [("s", "v", "g", "1", 0), ("s", "v", "h", "1", 0), ("s", "v", "g", "1", 86400), ("t", "v", None, "2", 0), ("s", "w", "g", "5", 0)]
    gifts = spark.createDataFrame(log, "uid string, vid string, good_id string, gold string, timestamp bigint")
    broadcasts = spark.createDataFrame([("v", "A"), ("v", "B"), ("v", "A"), ("w", None)], "vid string, area string")
    cube = revenue.gift_cube(gifts, broadcasts)
    subtotals = cube.where("all_days and all_goods").select("all_areas", "area", "gifts", "gold_sum", "senders")
    assert sorted(map(tuple, subtotals.collect()), key=str) == [
        (False, "A", 4, 5, 2),
        (False, "B", 4, 5, 2),
        (False, None, 1, 5, 1),
        (True, None, 5, 10, 2),
    ]


@pytest.mark.parametrize("slots", [2, 5, 1 << 14])
def test_nth_smallest(spark, slots):
    rng = random.Random(slots)
    values = [rng.choice([rng.randint(-9, 9), rng.randint(-(2**62), 2**62), 2**63 - 1, -(2**63)]) for _ in range(200)]
    places = [1, 2, 40, 80, 100, 199, 200]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    if slots == 2:
        rows, values = rows.where("v between -9 and 9"), [v for v in values if -9 <= v <= 9]
        places = [p for p in places if p <= len(values)]
    assert revenue.nth_smallest(rows, "v", places, slots) == [sorted(values)[p - 1] for p in places]


def test_no_senders(spark):
    log = spark.createDataFrame([("a", "x", 5)], "uid string, gold string, timestamp bigint")
    assert revenue.value_segments(revenue.sender_totals(log)).collect() == []


def test_regions_hold_the_table_in_key_order(spark):
    """One row with half of all bytes, one without a qualifier; each region's files hold its keys alone."""
    rows = [(f"u{i}", "info", f"q{j}", j, "x" * (i % 9)) for i in range(200) for j in range(3)]
    rows += [("u5", "info", f"big{j}", 1, "y" * 100) for j in range(300)] + [("é", "info", None, 1, None)]
    table = spark.createDataFrame(rows, c.CELL_SCHEMA)
    folder = workspace.new_dir(spark, "regions")
    listed = cell_regions.rebalance(table, folder, regions=7).collect()
    written = spark.read.parquet(folder)
    assert sorted(map(tuple, written.select(*c.CELL_COLUMNS).collect()), key=str) == sorted(rows, key=str)
    held = written.groupBy("region").agg(F.min("row_key"), F.max("row_key"), F.countDistinct("row_key"), F.count("*"), F.sum(cell_regions.version_size()))
    assert sorted(map(tuple, held.collect())) == [tuple(r) for r in listed]
    keys = [k.encode() for r in listed for k in (r["first_key"], r["last_key"])]
    assert keys == sorted(keys)


def test_ranks_skip_after_ties(spark):
    rows = [(1, "a", "x", 90), (2, "b", "x", 90), (3, "c", "x", 80), (3, "c", "x", 70), (3, "c", "y", 101), (4, "d", "y", None), (1, "a", "y", 0)]
    cards = report_cards(spark.createDataFrame(rows, "id int, name string, sub string, score int"))
    assert sorted(tuple(r) for r in cards.collect()) == [
        (1, "a", {"x": 90, "y": 0}, {"x": 1, "y": 1}, 90, 1),
        (2, "b", {"x": 90}, {"x": 1}, 90, 1),
        (3, "c", {"x": 80}, {"x": 3}, 80, 3),
    ]
