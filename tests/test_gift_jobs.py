"""Gift-log jobs against their DuckDB expected-result SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest

from brightwell.operators import gifts as g
from brightwell.plans import gifts as plans
from brightwell.sources.logs import BROADCAST_SCHEMA, GIFT_SCHEMA
from tests.compare import assert_same, duck, folders

CASES = [
    (plans.gift_log_load, plans.GIFT_LOG_LOAD_SQL),
    (plans.gift_gold_parse, plans.GIFT_GOLD_PARSE_SQL),
    (plans.gift_totals_per_broadcast, plans.GIFT_TOTALS_PER_BROADCAST_SQL),
    (plans.gift_broadcast_join, plans.GIFT_BROADCAST_JOIN_SQL),
    (plans.broadcast_gold_preaggregated, plans.BROADCAST_GOLD_PREAGGREGATED_SQL),
    (plans.streamer_gold_by_area, plans.STREAMER_GOLD_BY_AREA_SQL),
    (plans.top_streamers_by_area, plans.TOP_STREAMERS_BY_AREA_SQL),
    (plans.daily_top_streamers_by_area, plans.DAILY_TOP_STREAMERS_BY_AREA_SQL),
    (plans.area_report_text_sink, plans.AREA_REPORT_TEXT_SINK_SQL),
    (plans.broadcast_log_upsert, plans.BROADCAST_LOG_UPSERT_SQL),
    (plans.approx_gold_quantiles_per_area, plans.APPROX_GOLD_QUANTILES_PER_AREA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", folders())
def test_matches_expected_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_worked_example_report(spark):
    """Made-up streamers: five in the north, of whom the weakest is left out, and one in the south."""
    owners = [("ann", "b1", "north"), ("bo", "b2", "north"), ("cy", "b3", "north"), ("di", "b4", "north"), ("ed", "b5", "north")]
    owners += [("flo", "b6", "south"), ("ann", "b7", "north")]
    videos = spark.createDataFrame([(u, v, a, "1", "0", "1", 1, "0", "video_info") for u, v, a in owners], BROADCAST_SCHEMA)
    given = [("b1", "15"), ("b1", "4"), ("b7", "6"), ("b2", "25"), ("b3", "7"), ("b3", "1"), ("b4", "100"), ("b5", "3"), ("b6", "12"), ("b9", "50")]
    gifts = spark.createDataFrame([("fan", v, "1", x, 1, "gift_record", None) for v, x in given], GIFT_SCHEMA)
    got = {r.area: r.top_n for r in g.top_streamers_by_area(g.valid_gifts(gifts), videos).collect()}
    assert got == {"north": "di:100,ann:25,bo:25,cy:8", "south": "flo:12"}


def test_gifts_of_impossible_times_stay(spark):
    times = [10**15, -(10**15), 1_772_323_200, None]
    gifts = spark.createDataFrame([("fan", "v", "1", "2", t, "gift_record", None) for t in times], GIFT_SCHEMA)
    for table in (g.typed_gifts(gifts), g.staged_gifts(gifts)):
        assert sorted(str(r.event_time)[:10] for r in table.collect()) == ["2026-03-01", "None", "None", "None"]
    videos = spark.createDataFrame([("u", "v", "A", "1", "0", "1", 1, "0", "video_info")], BROADCAST_SCHEMA)
    days = g.daily_top_streamers_by_area(g.valid_gifts(gifts), videos).collect()
    assert sorted((str(r.day), r.top_n) for r in days) == [("2026-03-01", "u:2"), ("None", "u:4")]


def test_gold_validation_edges(spark):
    values = ["+7", " 10", "10 ", "1.5", "", "ten", "-5", "007", "1e3", "١٢", "2147483647", "2147483648", "-2147483648", None, "10\n"]
    df = spark.createDataFrame([(v,) for v in values], "gold string")
    got = [(r.gold, r.gold_int, r.valid) for r in g.parse_gold(df).collect()]
    want_int = [7, None, None, None, None, None, -5, 7, None, None, 2147483647, None, -2147483648, None, None]
    assert [x[1] for x in got] == want_int
    assert [x[2] for x in got] == [v is not None for v in want_int]


def test_sums_do_not_wrap(spark):
    videos = spark.createDataFrame([("u", "v", "A", "1", "0", "1", 1, "0", "video_info")], BROADCAST_SCHEMA)
    gifts = spark.createDataFrame([("s", "v", "1", "2000000000", 1, "gift_record", None)] * 2, GIFT_SCHEMA)
    row = g.streamer_gold_by_area(g.valid_gifts(gifts), videos).collect()[0]
    assert row.gold_sum == 4_000_000_000


def test_report_plan_limits_before_shuffle(spark, sf001):
    gifts, broadcasts = plans._logs(spark, sf001)
    report = g.top_streamers_by_area(g.valid_gifts(gifts), broadcasts)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final
    assert "PythonUDF" not in final and "BatchEvalPython" not in final


def test_null_area_is_its_own_group(spark):
    videos = spark.createDataFrame(
        [("a", "v1", None, "1", "0", "1", 1, "0", "video_info"), ("b", "v2", "", "1", "0", "1", 1, "0", "video_info")],
        BROADCAST_SCHEMA,
    )
    gifts = spark.createDataFrame(
        [("s", "v1", "1", "5", 1, "gift_record", None), ("s", "v2", "1", "6", 1, "gift_record", None), ("s", None, "1", "6", 1, "gift_record", None)],
        GIFT_SCHEMA,
    )
    got = {r.area: r.top_n for r in g.top_streamers_by_area(g.valid_gifts(gifts), videos).collect()}
    assert got == {None: "a:5", "": "b:6"}


def test_broadcast_upsert_is_idempotent_and_order_free(spark, data_dir, tmp_path):
    root = f"{data_dir}/{folders()[-1]}"
    _, log = plans._logs(spark, root)
    once = plans.upsert_broadcasts(spark, None, log, str(tmp_path / "v1"))
    twice = plans.upsert_broadcasts(spark, str(tmp_path / "v1"), log, str(tmp_path / "v2"))
    halves = log.randomSplit([0.5, 0.5], seed=3)
    first = plans.upsert_broadcasts(spark, None, halves[1], str(tmp_path / "h1"))
    both = plans.upsert_broadcasts(spark, str(tmp_path / "h1"), halves[0], str(tmp_path / "h2"))
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert rows == sorted(tuple(r) for r in both.collect())
    assert len(rows) == log.where("vid IS NOT NULL").select("vid").distinct().count()
    assert first.count() > 0


@pytest.mark.parametrize("folder", folders())
def test_quarantine_holds_the_rest(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(plans.gift_quarantine(spark, root), duck(root), plans.GIFT_QUARANTINE_SQL)


def test_report_from_json_logs_with_text_schemas(spark, data_dir, tmp_path):
    from brightwell.sources.logs import read_broadcasts, read_gifts

    root = f"{data_dir}/sf0.01"
    gifts_pq, broadcasts_pq = plans._logs(spark, root)
    # The same logs as JSON lines, read back with every field declared as text.
    gifts_pq.write.json(str(tmp_path / "gifts"))
    broadcasts_pq.write.json(str(tmp_path / "videos"))
    gifts_js = read_gifts(spark, str(tmp_path / "gifts"), fmt="json")
    videos_js = read_broadcasts(spark, str(tmp_path / "videos"), fmt="json")
    assert all(f.dataType.simpleString() == "string" for f in gifts_js.schema.fields)
    from_json = g.top_streamers_by_area(g.valid_gifts(gifts_js), videos_js)
    assert_same(from_json, duck(root), plans.TOP_STREAMERS_BY_AREA_SQL)
    typed = g.staged_valid(g.staged_gifts(gifts_js))
    assert dict(typed.dtypes)["recv_ts"] == "timestamp" and dict(typed.dtypes)["event_time"] == "timestamp"
    assert typed.count() == g.valid_gifts(gifts_pq).count()
