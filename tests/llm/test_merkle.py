"""Merkle roots and proofs against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from brightwell.llm.merkle import folded, merkle_proofs, proof_digest, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """(root, each leaf's siblings from the bottom up), one level after the other."""
    proofs, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        above, above_under = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for slot in range(len(run)):
                for leaf in under[start + slot]:
                    proofs[leaf] += run[:slot] + run[slot + 1 :]
            above.append(sha(*run))
            above_under.append(sum(under[start : start + fanout], []))
        nodes, under = above, above_under
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([r[2] for r in g], fanout) for g in groups.values()]
    root, above = tree([t[0] for t in trees], fanout)
    return sorted(
        (str(r[0]), str(r[1]), r[2], subroot, root, sha(*proof, *over))
        for g, (subroot, proofs), over in zip(groups.values(), trees, above)
        for r, proof in zip(g, proofs)
    )


def check(spark, rows, fanout):
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "id long, lang string, leaf string, root string, place int")
    got = merkle_proofs(table, "leaf", "lang", "id", fanout)
    again = folded(F.col("row.leaf"), F.col("steps"))
    got = got.select("row.id", "row.lang", "row.leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof"), again.alias("again"))
    got = got.collect()
    assert all(r["again"] == r["root"] for r in got)
    assert sorted((str(r["id"]), str(r["lang"]), *r[2:6]) for r in got) == expected(rows, fanout)


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_of_groups_of_all_sizes(spark, fanout):
    sizes = {None: 3, "": 1, "en": 37, "de": 16, "é": 17, "z": 2}
    rows = [(i * 7 % 101, lang, sha(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", sha("null id")), (7, "en", sha("tie")), (7, "en", sha("tie"))]
    check(spark, rows, fanout)


def test_one_row_and_none(spark):
    check(spark, [(1, "en", sha("only"))], 2)
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle_proofs(empty, "leaf", "lang", "id").collect() == []


def test_fields_cannot_run_together(spark):
    rows = spark.createDataFrame([("ab", "c", None), ("a", "bc", None), (None, "-", "é")], "a string, b string, c string")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("2:ab1:c-"), sha("1:a2:bc-"), sha("-1:-2:é")]
