"""Catalog-table jobs, and estimate jobs checked against exact answers."""

from __future__ import annotations

import pytest

from brightwell.plans import catalog as cat
from brightwell.plans import gifts, words
from brightwell.sources import catalog
from tests.compare import assert_same, duck, folders

CATALOG_CASES = [
    (cat.score_table_create, cat.SCORE_TABLE_SQL),
    (cat.score_insert_overwrite, cat.SCORE_TABLE_SQL),
    (cat.score_save_overwrite, cat.SCORE_TABLE_SQL),
    (cat.score_save_append, cat.SCORE_SAVE_APPEND_SQL),
    (cat.score_insert_values, cat.SCORE_INSERT_VALUES_SQL),
    (cat.score_table_scan, cat.SCORE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CATALOG_CASES, ids=[c[0].__name__ for c in CATALOG_CASES])
@pytest.mark.parametrize("folder", folders())
def test_catalog_jobs(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)


def test_text_table_keeps_commas_and_rejects_other_columns(spark):
    name = "comma_check"
    cat.create_score_table(spark, name)
    rows = spark.createDataFrame([(1, "a,b", "math", None)], "id int, name string, sub string, score int")
    catalog.insert_into(rows, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "a,b", "math", None)]
    catalog.save_overwrite(rows, "append_check")
    with pytest.raises(ValueError):
        catalog.save_append(rows.select("id", "name"), "append_check")
    assert spark.table("append_check").count() == 1


def test_insert_matches_by_position_and_append_by_name(spark):
    a = spark.createDataFrame([("x", "y")], "p string, q string")
    catalog.save_overwrite(a, "order_check")
    catalog.insert_into(a.select("q", "p"), "order_check")
    catalog.save_append(a.select("q", "p"), "order_check")
    assert sorted(tuple(r) for r in spark.table("order_check").collect()) == [("x", "y"), ("x", "y"), ("y", "x")]


def test_distinct_senders_within_five_percent(spark, sf001):
    got = {r.area: r.senders_est for r in gifts.approx_distinct_senders_per_area(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(f"SELECT area, count(DISTINCT sender_uid) FROM ({gifts.GIFT_BROADCAST_JOIN_SQL}) GROUP BY area").fetchall())
    assert got.keys() == exact.keys()
    for area, n in exact.items():
        assert abs(got[area] - n) <= 0.05 * n


def test_gold_quantiles_within_rank_bound(spark, sf001):
    con = duck(sf001)
    got = {r.area: (r.gold_p50, r.gold_p90) for r in gifts.approx_gold_quantiles_per_area(spark, sf001).collect()}
    for area, (p50, p90) in got.items():
        where = "area IS NULL" if area is None else f"area = '{area}'"
        golds = [x[0] for x in con.execute(f"SELECT gold FROM ({gifts.GIFT_BROADCAST_JOIN_SQL}) WHERE {where} ORDER BY gold").fetchall()]
        n = len(golds)
        for q, value in ((0.5, p50), (0.9, p90)):
            ranks = [i + 1 for i, x in enumerate(golds) if x == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_broadcasts_bounds(spark, sf001):
    got = {r.vid for r in gifts.approx_heavy_broadcasts(spark, sf001).collect()}
    rows = duck(sf001).execute("SELECT vid, count(*) FROM gift_events WHERE vid IS NOT NULL GROUP BY vid").fetchall()
    total = sum(n for _, n in rows)
    assert {v for v, n in rows if n > 0.01 * total} <= got
    assert not {v for v, n in rows if n < 0.005 * total} & got


def test_top_words_and_distinct_words(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(words.WORD_COUNT_SPACE_SQL).fetchall())
    n_tokens = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r.word: r.est_count for r in words.approx_top_words(spark, sf001).collect()}
    assert len(got) == 20
    assert {w for w, n in exact.items() if n > c20 + 0.001 * n_tokens} <= got.keys()
    assert all(exact[w] >= c20 - 0.001 * n_tokens and abs(exact[w] - est) <= 0.001 * n_tokens for w, est in got.items())
    est = words.approx_distinct_words(spark, sf001).collect()[0].distinct_est
    assert abs(est - len(exact)) <= 0.02 * len(exact)


@pytest.mark.parametrize("folder", folders())
def test_exact_estimates_match_their_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(gifts.approx_heavy_broadcasts(spark, root), duck(root), gifts.APPROX_HEAVY_BROADCASTS_SQL)
    assert_same(words.approx_top_words(spark, root), duck(root), words.APPROX_TOP_WORDS_SQL)


def test_append_uses_the_tables_own_format(spark):
    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    catalog.save_overwrite(rows, "csv_append_check", fmt="csv")
    catalog.save_append(rows.select("name", "id"), "csv_append_check")
    assert catalog.table_format(spark, "csv_append_check") == "csv"
    assert sorted(tuple(r) for r in spark.table("csv_append_check").collect()) == [(1, "a"), (1, "a")]
