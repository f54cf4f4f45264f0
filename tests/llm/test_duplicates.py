"""Exact and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from brightwell.llm import components, exact_dedup, simhash

SCHEMA = "doc_id long, text string, id string, n int, digest string, fp string"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, None, None) for i, t in texts], SCHEMA)


def reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


TEXTS = [
    (5, "one  two\tthree"),
    (3, "one two three"),
    (9, "one two three "),
    (4, None),
    (2, ""),
    (8, " \n"),
    (7, "long " * 50_000),
    (6, "long " * 50_000),
    (1, "alone"),
    (12, "one\x0btwo\x0cthree"),
]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(spark, weak):
    """Also with a hash that puts different texts together."""
    options = {"digest": lambda t: F.unhex(F.hex(F.length(t) % 3))} if weak else {}
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, TEXTS), **options).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS}
    assert len(got) == len(TEXTS)
    for i, t in plain.items():
        same = [j for j, u in plain.items() if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(same), len(same), i == min(same))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_exact_duplicates_of_null_ids_and_repeated_rows(spark):
    rows = exact_dedup.exact_duplicates(table(spark, [(None, "a b"), (2, "a b"), (2, "a b"), (None, "c")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == [
        ("2", "2", 3, False),
        ("2", "2", 3, True),
        ("None", "2", 3, False),
        ("None", "None", 1, True),
    ]


def test_empty_tables(spark):
    assert exact_dedup.exact_duplicates(table(spark, [])).collect() == []
    assert simhash.near_duplicates(table(spark, [])).collect() == []


def slow_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(3)
    texts = [(100, None), (101, ""), (102, " \t"), (103, "Two WORDS"), (104, "two words"), (105, "ÀB c d"), (106, "àb c d")]
    for group in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 9) for _ in range(300)]
        for k in range(rng.randint(1, 8)):
            texts.append((group * 10 + k + 200, " ".join(words)))
            words[rng.randrange(300)] = "changed"
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: slow_fingerprint(t or "") for i, t in texts}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprint_links_keep_every_group(spark, distance):
    """Random clusters, among them one dense one, differing in up to six bits."""
    rng = random.Random(distance)
    prints = set()
    for size in (1, 2, 3, 5, 40, 200):
        for _ in range(6 if size < 40 else 1):
            centre = rng.getrandbits(64)
            low = rng.randrange(50)
            for _ in range(size):
                spread = [rng.randrange(low, low + 14) if size % 2 else rng.randrange(64) for _ in range(rng.randint(0, 3))]
                prints.add(centre ^ sum(1 << b for b in set(spread)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    met = fps.mapInArrow(simhash._ball_keys(distance), "block byte, variant long, fp long")
    met = met.repartition("block", "variant").sortWithinPartitions("block", "variant")
    found = components.components(met.mapInArrow(simhash._links(distance), "a long, b long")).collect()
    root = {r.node: r.root for r in found}
    mask = (1 << 64) - 1
    expected = reachable(signed, lambda a, b: ((a & mask) ^ (b & mask)).bit_count() <= distance)
    assert {v: root.get(v, v) for v in signed} == expected


def test_components_of_chains_stars_and_odd_edges(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(999, i) for i in range(300, 340)] + [(7, 7), (5, None), (None, 6)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)]
    rng.shuffle(edges)
    found = components.components(spark.createDataFrame(edges, "x long, y long").repartition(7))
    got = {r.node: r.root for r in found.collect()}
    real = {(a, b) for a, b in edges if a is not None and b is not None}
    nodes = sorted({n for e in real for n in e})
    expected = reachable(nodes, lambda a, b: (a, b) in real or (b, a) in real)
    assert {n: got.get(n, n) for n in nodes} == expected
