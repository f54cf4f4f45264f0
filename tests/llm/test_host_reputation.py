"""Rules on urls, and host reputations against numerical integration."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from brightwell.llm.host_reputation import Rule, beta_below, judge_urls, prior_weight, url_host, url_path, with_domain

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]
PAGES = "page_id long, url string, good int, host string, labelled int"


def judged(spark, pages, **options):
    table = spark.createDataFrame([(i, url, good, "x", 1) for i, (url, good) in enumerate(pages)], PAGES)
    return {r["page_id"]: r for r in judge_urls(table, RULES, **options).collect()}


def test_rules(spark):
    urls = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/#a?b": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://org/fr/x://y/z": ("org", "/fr/x://y/z", "org/fr/", "allow"),
        "//example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, [(u, None) for u in urls])
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(rows.items())] == list(urls.values())


def test_domains(spark):
    hosts = {
        "a.b.example.com": ("com", "example.com"),
        "example.co.uk": ("co.uk", "example.co.uk"),
        "www.example.co.uk:80": ("co.uk", "example.co.uk"),
        "user@shop.example.de.": ("de", "example.de"),
        "co.uk": ("uk", "co.uk"),
        "localhost": ("", "localhost"),
        "10.0.0.1:8080": ("", "10.0.0.1"),
        "[::1]": ("", "[::1]"),
        "": ("", ""),
    }
    table = with_domain(spark.createDataFrame([(h,) for h in hosts], "host string"))
    assert {r["host"]: (r["suffix"], r["domain"]) for r in table.collect()} == hosts


def test_reputation_blocks_only_hosts_known_to_be_bad(spark):
    rng = random.Random(1)
    pages = []
    for domain in range(30):
        for host in range(5):
            share = 0.02 if host == 0 and domain < 10 else 0.9
            pages += [(f"http://h{host}.d{domain}.com/{i}", int(rng.random() < share)) for i in range(40)]
    pages += [("http://new.d1.com/", None), ("http://new.unseen.com/", None), ("http://other.example/", None), ("http://h9.d1.com/", 0)]
    rows = judged(spark, pages)
    blocked = {r["host"] for r in rows.values() if r["verdict"] == "block"}
    assert blocked == {f"h0.d{d}.com" for d in range(10)}
    assert len(rows) == len(pages)


def test_no_labels_and_no_pages(spark):
    assert judged(spark, [("http://a.com/", None)])[0]["verdict"] == "allow"
    assert judged(spark, []) == {}


def test_beta_probabilities():
    grid = (np.arange(400_000) + 0.5) / 400_000
    for a, b, x in [(1, 1, 0.3), (2.5, 7, 0.5), (40, 3, 0.9), (0.7, 0.9, 0.2), (900, 1100, 0.45), (12, 300, 0.5)]:
        logs = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        density = np.exp(logs - logs.max())
        want = density[grid < x].sum() / density.sum()
        allowed = 2e-3 if min(a, b) < 1 else 1e-4
        assert abs(beta_below(np.array([a]), np.array([b]), x)[0] - want) < allowed


def test_prior_weight_is_recovered(spark):
    """Shares drawn from beta priors of known weight, seen through few pages each."""
    rng = np.random.default_rng(5)
    for weight in (4, 40):
        rate = rng.beta(0.7 * weight, 0.3 * weight, 8000)
        n = rng.integers(1, 30, 8000)
        rows = [(int(i % 40), int(k), int(g)) for i, (k, g) in enumerate(zip(n, rng.binomial(n, rate)))]
        found = prior_weight(spark.createDataFrame(rows, "parent int, n long, good long"), "parent")
        assert 0.8 * weight < found < 1.25 * weight


def test_host_and_path_keep_line_breaks(spark):
    row = spark.range(1).select(url_host(F.lit("http://A\nB/c\nd?e")), url_path(F.lit("http://A\nB/c\nd?e"))).first()
    assert tuple(row) == ("a\nb", "/c\nd")
