"""Merkle trees over the rows of a dataset, with a proof for every row.

Each row's digest is a leaf. Rows of one group form a tree, in order; the
groups' roots form the tree above them, whose root stands for the dataset. A
proof holds the digests that, together with the row's own, give the root again,
so a single row can be checked without the rest.

Trees are built several levels at a time: conditional aggregates spread a run of
neighbouring nodes over one column for each slot, and the digests above them
follow from these columns. On the way down, the columns beside a node's own are
its part of the proof. So 1,000 million rows take ten shuffles up and ten joins
down, each on an eighth of the rows before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import dealt_out, written
from brightwell.operators.ranking import with_position

# Nodes that one row of a shuffle holds, at most (at least one level).
_SLOTS = 8
# Groups of which a table is small enough to send to every task.
_FEW_GROUPS = 100_000


def field_text(value: Column) -> Column:
    """``-`` for null, else the UTF-8 length, ``:`` and the value, so that fields cannot run together."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*fields: Column) -> Column:
    """SHA-256, as hex text, of a row's fields."""
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level to the root's."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda s: F.concat(s["left"], s["right"]))), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def _levels(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= _SLOTS:
        levels += 1
    return levels


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per run of nodes: the digests of each level in slots, and the topmost one.

    ``nodes`` has ``tree, place, size`` (nodes in that tree), ``digest`` and
    ``item``. A tree that has only one node left keeps it as it is.
    """
    levels = _levels(fanout)
    width = fanout**levels
    slots = [f"max(CASE WHEN place % {width} = {s} THEN struct(digest, item) END) AS node_{s}" for s in range(width)]
    runs = nodes.groupBy("tree", F.expr(f"place div {width}").alias("run"), "size").agg(*map(F.expr, slots))
    items = ", ".join(f"node_{s}.item" for s in range(width))
    digests = [f"node_{s}.digest AS d0_{s}" for s in range(width)]
    runs = runs.selectExpr("tree", "run AS place", f"array({items}) AS items", "size AS size_0", *digests)
    for level in range(levels):
        width //= fanout
        above = []
        for s in range(width):
            children = [f"d{level}_{c}" for c in range(s * fanout, (s + 1) * fanout)]
            joined = f"WHEN {children[0]} IS NOT NULL THEN sha2(concat_ws('', {', '.join(children)}), 256)"
            above.append(f"CASE WHEN size_{level} = 1 THEN {children[0]} {joined} END AS d{level + 1}_{s}")
        runs = runs.selectExpr("*", f"(size_{level} + {fanout - 1}) div {fanout} AS size_{level + 1}", *above)
    return runs


def _parents(runs: DataFrame, fanout: int) -> DataFrame:
    top = _levels(fanout)
    return runs.selectExpr("tree", "place", f"size_{top} AS size", f"d{top}_0 AS digest", "0 AS item")


def _children(runs: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The runs' nodes, each with its proof: its siblings at each level, then its run's own proof."""
    levels = _levels(fanout)
    width = fanout**levels
    nodes = []
    for s in range(width):
        steps = []
        for level in range(levels):
            own = s // fanout**level
            first = own - own % fanout
            left, right = (
                ", ".join(["''", *(f"d{level}_{c}" for c in side)]) for side in (range(first, own), range(own + 1, first + fanout))
            )
            sides = f"struct(concat_ws({left}) AS left, concat_ws({right}) AS right)"
            steps.append(f"CASE WHEN size_{level} > 1 THEN {sides} END")
        proof = f"concat(array_compact(array({', '.join(steps)})), steps)"
        node = f"struct(place * {width} + {s} AS place, items[{s}] AS item, {proof} AS steps)"
        nodes.append(f"CASE WHEN d0_{s} IS NOT NULL THEN {node} END")
    joined = runs.join(above, ["tree", "place"])
    return joined.selectExpr("tree", "roots", f"inline(array_compact(array({', '.join(nodes)})))")


def _climb(nodes: DataFrame, largest: int, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every shuffle on the way up, and each tree's root."""
    passes = []
    while True:
        passes.append(written(_runs(nodes, fanout), "merkle-runs"))
        nodes = _parents(passes[-1], fanout)
        largest = -(-largest // fanout ** _levels(fanout))
        if largest <= 1:
            return passes, nodes


def _descend(passes: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    for runs in reversed(passes):
        above = _children(runs, above, fanout)
    return above


def merkle_proofs(rows: DataFrame, leaf_col: str, group_col: str, order_col: str, fanout: int = 2) -> DataFrame:
    """One row per row of ``rows``: ``row`` (all its columns), ``subroot, root, steps``.

    ``leaf_col`` holds digests. The rows of a group form a tree by ``order_col``,
    null first, equal ones by digest. While several nodes remain, every ``fanout``
    consecutive ones become the digest of their joined hex text, the last run even
    if it has one; a group of one row is its own subroot. Subroots, by group with
    null first, give ``root`` likewise. ``steps`` is the proof: for each level the
    siblings' hex text ``left`` and ``right`` of the node (see ``folded``). An
    empty table gives an empty result; repeated rows are leaves of their own.
    """
    group = F.struct(F.col(group_col).isNotNull().alias("known"), F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("name"))
    leaves = rows.select(
        group.alias("tree"), F.col(order_col).alias("rank"), F.col(leaf_col).alias("digest"), F.struct(*rows.columns).alias("item")
    )
    order = [F.col("tree"), F.col("rank"), F.col("digest")]
    leaves = with_position(written(leaves, "merkle-leaves"), order, "position").drop("rank")
    trees = leaves.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    largest, groups = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    trees = F.broadcast(trees) if groups <= _FEW_GROUPS else dealt_out(trees)
    placed = leaves.join(trees, "tree").withColumn("place", F.col("position") - F.col("first"))
    passes, subroots = _climb(placed, largest, fanout)

    subroots = with_position(subroots.select("tree", "digest"), [F.col("tree")], "position")
    top = subroots.select(
        F.lit(0).alias("tree"),
        (F.col("position") - 1).alias("place"),
        F.lit(groups).cast("bigint").alias("size"),
        "digest",
        F.struct("tree", F.col("digest").alias("subroot")).alias("item"),
    )
    top_passes, root = _climb(top, groups, fanout)
    no_steps = F.array().cast("array<struct<left:string,right:string>>").alias("steps")
    root = root.select("tree", "place", F.col("digest").alias("roots"), no_steps)
    proven = _descend(top_passes, root, fanout).select(
        F.col("item.tree").alias("tree"),
        F.lit(0).cast("bigint").alias("place"),
        F.struct("item.subroot", F.col("roots").alias("root")).alias("roots"),
        "steps",
    )
    return _descend(passes, proven, fanout).select(F.col("item").alias("row"), "roots.*", "steps")
