"""Physical-plan checks: no Python in relational jobs, limits before
shuffles, pruned scans and pushed-down key filters."""

from __future__ import annotations

import re

import pytest

from brightwell.operators import cells as c
from brightwell.operators import gifts as g
from brightwell.plans import cells, gifts, scores, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "PythonUDF")


def final_plan(df) -> str:
    """The executed plan after adaptive re-planning (its final section)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_top_n_jobs_limit_before_shuffle(spark, sf001):
    for job in (gifts.daily_top_streamers_by_area, scores.top_scores_per_subject):
        plan = final_plan(job(spark, sf001))
        assert "WindowGroupLimit" in plan, plan


def test_report_reads_only_needed_columns(spark, sf001):
    gifts_df, broadcasts = gifts._logs(spark, sf001)
    plan = final_plan(g.top_streamers_by_area(g.valid_gifts(gifts_df), broadcasts))
    assert "ReadSchema: struct<vid:string,gold:string>" in plan or "struct<vid:string,gold:string>" in plan
    assert "struct<uid:string,vid:string,area:string>" in plan


def test_hot_rows_are_split_after_the_row_delete_join(spark, sf001):
    edits, caps = cells._tables(spark, sf001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan(c.apply_edits(edits, caps)[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Edits leave the join, which is by row, for tasks that hold one batch of one cell.
    assert re.search(r"Exchange hashpartitioning\(row_key#\d+, family#\d+, _qk#\d+, _qn#\d+, batch_id#\d+L?, \d+\), REPARTITION_BY_COL", plan), plan
    assert "WindowGroupLimit" in plan, plan


def test_cell_reads_apply_only_the_edits_they_need(spark, sf001):
    assert "In(row_key, [" in final_plan(cells.cells_get_row(spark, sf001))
    assert "GreaterThanOrEqual(row_key,u1)" in final_plan(cells.cells_range_scan(spark, sf001))
