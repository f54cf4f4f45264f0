"""Live peaks, daily summaries, retention and lateness against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from brightwell import workspace
from brightwell.operators import air_time, senders
from brightwell.operators.gifts import valid_gifts
from brightwell.plans import audience
from tests.compare import assert_same, duck, folders

JOBS = [
    (audience.peak_live_broadcasts_by_area, audience.PEAK_LIVE_BROADCASTS_BY_AREA_SQL),
    (audience.streamer_daily_summary, audience.STREAMER_DAILY_SUMMARY_SQL),
    (audience.sender_retention_by_week, audience.SENDER_RETENTION_BY_WEEK_SQL),
    (audience.gift_late_share, audience.GIFT_LATE_SHARE_SQL),
]
LOG = "uid string, vid string, area string, start_time string, end_time string"
GIFTS = "uid string, vid string, gold string, timestamp bigint"


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("bucket_seconds", [1, 7, 86_400])
def test_peak_counts_every_second(spark, bucket_seconds):
    """Short broadcasts that meet at their ends, counted second by second."""
    rng = random.Random(bucket_seconds)
    periods = {(rng.choice(["a", "A ", "", None]), f"v{i}"): sorted(rng.choices(range(60), k=2)) for i in range(120)}
    log = [("u", vid, area, str(s), str(e)) for (area, vid), (s, e) in periods.items()] * 2
    log += [("u", "v0", "bad", "5", None), ("u", "v1", "bad", "-5", "9"), ("u", "v2", "bad", "7", "7"), ("u", "v3", "bad", "100000000000", "100000000001")]
    want = {}
    for area in {a for a, _ in periods}:
        live = [sum(a == area and s <= t < e for (a, _), (s, e) in periods.items()) for t in range(60)]
        want[area] = (max(live), live.index(max(live)))
    got = air_time.peak_live_by_area(spark.createDataFrame(log, LOG), bucket_seconds).collect()
    assert {r["area"]: (r["peak"], int(r["peak_at"].replace(tzinfo=dt.timezone.utc).timestamp())) for r in got} == want


def test_one_day_is_replaced_alone(spark):
    day = 86_400
    log = spark.createDataFrame([("s", "v", "a", "10", "20"), ("s", "w", "a", str(day), str(day + 5)), ("t", "x", "a", str(2 * day), None)], LOG)
    gifts = [("g", "v", "5", 30), ("h", "v", "7", day + 1), ("g", "v", "1", day + 2)]
    table = workspace.unique_name("days")
    audience.refresh_daily_summary(spark.createDataFrame(gifts, GIFTS), log, table)

    def stored():
        return {(r["uid"], str(r["day"])): tuple(r[c] for c in air_time.DAILY_SUMS) for r in spark.table(table).collect()}

    first = stored()
    assert first == {("s", "1970-01-01"): (1, 10, 1, 5, 1), ("s", "1970-01-02"): (1, 5, 2, 8, 2), ("t", "1970-01-03"): (1, 0, 0, 0, 0)}
    files = {f for f in spark.table(table).inputFiles() if "1970-01-02" not in f}

    # A late gift changes two days; only the day asked for is computed again.
    later = spark.createDataFrame([*gifts, ("k", "w", "100", day + 9), ("k", "w", "100", 40)], GIFTS)
    audience.refresh_daily_summary(later, log, table, "1970-01-02", "1970-01-02")
    assert stored() == first | {("s", "1970-01-02"): (1, 5, 3, 108, 3)}
    assert files <= set(spark.table(table).inputFiles())

    # A day that has no rows any more is emptied, and no other.
    audience.refresh_daily_summary(later, log.where("uid <> 't'"), table, "1970-01-03", "1970-01-03")
    assert stored() == {k: v for k, v in first.items() if k[0] != "t"} | {("s", "1970-01-02"): (1, 5, 3, 108, 3)}


def test_a_refresh_reads_only_its_days(spark, sf001):
    gifts = valid_gifts(audience._gifts(spark, sf001))
    summary = air_time.streamer_days(gifts, audience._broadcasts(spark, sf001), "2026-03-05", "2026-03-06")
    assert {str(r[0]) for r in summary.select("day").distinct().collect()} == {"2026-03-05", "2026-03-06"}


def test_retention_over_many_years(spark):
    """Weeks begin on Monday, also before 1970-01-05, and may be far apart."""
    week, monday = 7 * 86_400, 4 * 86_400
    gifts = [("a", monday - 1), ("a", monday), ("a", monday + 63 * week), ("b", 0), ("b", 0), ("b", monday + 3000 * week), ("c", monday)]
    gifts += [("d", -1), ("d", None), ("d", 10**11)]
    table = spark.createDataFrame(gifts, "uid string, timestamp bigint")
    got = {(str(r["cohort_week"]), r["weeks_later"]): (r["senders"], r["share"]) for r in senders.weekly_retention(table).collect()}
    first = "1969-12-29"
    assert got == {(first, 0): (2, 1.0), (first, 1): (1, 0.5), (first, 64): (1, 0.5), (first, 3001): (1, 0.5), ("1970-01-05", 0): (1, 1.0)}
