"""Block or allow web pages by rules, and by what is known of their hosts.

Rules come first. Where none fits, the host's reputation decides: the share of
good pages among its labelled ones, shrunk towards that of its registered
domain, which is shrunk towards that of its suffix (``com``, ``co.uk``). Each
prior is a beta distribution; how much it weighs comes from how far hosts of
one domain, domains of one suffix and suffixes differ in the labelled pages.
A host is blocked only when its share of good pages is almost surely too low,
so hosts of which little is known are allowed if their domain's are fine.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import dealt_out, written

ALLOW, BLOCK = "allow", "block"
# Generic names below which countries register domains, as in co.uk.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"
# How many labelled pages a prior weighs when the labelled pages cannot tell, and its bounds.
USUAL_WEIGHT, LEAST_WEIGHT, MOST_WEIGHT = 10.0, 1.0, 10_000.0


class Rule(NamedTuple):
    """A verdict on a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def with_domain(hosts: DataFrame) -> DataFrame:
    """``hosts`` with the public ``suffix`` of each host and the registered ``domain`` below it.

    User names, ports and a final dot are left aside. An address of numbers is a
    domain of its own, without a suffix; so is a host of a single name.
    """
    name = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    numeric = name.rlike(r"^[0-9.]*$|[\[:]")
    suffix = F.regexp_extract(name, rf"\.((?:(?:{SECOND_LEVEL})\.)?[a-z][a-z]|[^.]+)$", 1)
    label = F.regexp_extract(F.substr(name, F.lit(1), F.length(name) - F.length("suffix")), r"([^.]*\.?)$", 1)
    domain = F.when(F.col("suffix") == "", name).otherwise(F.concat(label, "suffix"))
    return hosts.withColumn("suffix", F.when(numeric, "").otherwise(suffix)).withColumn("domain", domain)


def prior_weight(children: DataFrame, parent: str) -> float:
    """How many labelled pages the parent's share of good ones weighs for a child.

    ``children`` has ``n`` labelled and ``good`` pages each. Their shares differ
    by chance, and by more if children of one parent differ in truth; the excess
    of the squared differences gives the beta prior's weight (method of moments).
    """
    sums = children.where("n > 0").groupBy(parent).agg(
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("nn"),
        F.sum("good").alias("good"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares"),
    )
    share = F.col("good") / F.col("n")
    chance = share * (1 - share)
    excess = F.sum(F.col("squares") - F.col("good") * share - chance * (F.col("k") - 1))
    scale = F.sum(chance * (F.col("n") - F.col("k") - (F.col("nn") - F.col("n")) / F.col("n")))
    excess, scale = sums.agg(excess, scale).first()
    if not scale or scale <= 0:
        return USUAL_WEIGHT
    alike = excess / scale
    return MOST_WEIGHT if alike <= 0 else min(max(1 / alike - 1, LEAST_WEIGHT), MOST_WEIGHT)


def beta_below(a: np.ndarray, b: np.ndarray, x: float) -> np.ndarray:
    """The probability that a beta(a, b) variable is below x, by its continued fraction."""
    a, b = np.asarray(a, float), np.asarray(b, float)
    turn = x > (a + 1) / (a + b + 2)
    p, q, at = np.where(turn, b, a), np.where(turn, a, b), np.where(turn, 1 - x, x)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(p + q) - log_gamma(p) - log_gamma(q) + p * np.log(at) + q * np.log1p(-at)) / p
    tiny = 1e-300
    c, d = np.ones_like(p), 1 / (1 - (p + q) * at / (p + 1))
    value = d.copy()
    steps = 50 + 5 * int(np.sqrt((p + q).max(initial=1)))
    for m in range(1, steps):
        for term in (
            m * (q - m) * at / ((p + 2 * m - 1) * (p + 2 * m)),
            -(p + m) * (p + q + m) * at / ((p + 2 * m) * (p + 2 * m + 1)),
        ):
            d, c = 1 + term * d, 1 + term / c
            d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
            value *= c * d
            done = np.abs(c * d - 1) < 1e-14
        if done.all():
            break
    return np.where(turn, 1 - front * value, front * value)


def _chance_below(good: Column, bad: Column, least: float) -> Column:
    @F.pandas_udf("double")
    def below(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(beta_below(a.to_numpy(), b.to_numpy(), least))

    return below(good, bad)


def host_reputations(outcomes: DataFrame, least_good: float = 0.5) -> DataFrame:
    """One row per host: ``host, labelled, good_rate, doubt``.

    ``outcomes`` has one row per page: its ``host``, and ``good``, which is 1, 0
    or null where the page is not labelled. ``good_rate`` is the expected share of
    good pages; ``doubt`` the probability that the share is below ``least_good``.
    """
    counted = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    hosts = written(with_domain(counted), "hosts")

    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    labelled, good = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()

    def shrunk(parent_rate: Column, weight: float) -> Column:
        return (F.col("good") + weight * parent_rate) / (F.col("n") + weight)

    everywhere = F.lit((good + 1) / (labelled + 2))
    weight = prior_weight(suffixes.withColumn("all", F.lit(0)), "all")
    suffixes = suffixes.select("suffix", shrunk(everywhere, weight).alias("suffix_rate"))
    weight = prior_weight(domains, "suffix")
    domains = domains.join(dealt_out(suffixes), "suffix")
    domains = domains.select("domain", shrunk(F.col("suffix_rate"), weight).alias("domain_rate"))
    weight = prior_weight(hosts, "domain")
    placed = hosts.join(dealt_out(domains), "domain").withColumn("a", F.col("good") + weight * F.col("domain_rate"))
    placed = placed.withColumn("b", F.col("n") + weight - F.col("a"))
    return placed.select(
        "host",
        F.col("n").alias("labelled"),
        (F.col("a") / (F.col("a") + F.col("b"))).alias("good_rate"),
        _chance_below(F.col("a"), F.col("b"), least_good).alias("doubt"),
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    good_col: str = "good",
    least_good: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """One row per page: id, ``host, path, rule, verdict, labelled, good_rate, doubt``.

    ``good_col`` is 1 or 0 where a page is labelled, else null. The longest rule
    that fits gives the verdict; without one, a page is blocked if its host's
    share of good pages is below ``least_good`` with at least the given
    confidence. Urls that are null or lack ``://`` have an empty host and path and
    share one reputation. Repeated pages count again. Without any labels every
    page that no rule blocks is allowed.
    """
    parts = pages.select(
        F.col(id_col).alias("id"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        F.col(good_col).cast("bigint").alias("good"),
    )
    known = host_reputations(parts.select("host", "good"), least_good)
    judged = parts.drop("good").join(dealt_out(known), "host")
    judged = judged.withColumn("found", first_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("doubt") >= confidence, BLOCK).otherwise(ALLOW)
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", by_host).alias("verdict"),
        "labelled",
        "good_rate",
        "doubt",
    )
