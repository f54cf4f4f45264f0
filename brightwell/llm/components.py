"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import dealt_out, written

_FOREST_EDGES = 4_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node of the edges (a, b), the smallest node it reaches by them."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        if np.array_equal(root, before):
            return nodes, nodes[root]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the same nodes as the given ones, one per node at most."""

    def forest(parts):
        ends = [np.concatenate([p.column(k).to_numpy() for p in parts]) for k in (0, 1)]
        node, root = smallest_reachable(*ends)
        moved = node != root
        return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(root[moved])], ["node", "root"])

    parts, rows = [], 0
    for batch in batches:
        parts.append(batch)
        rows += batch.num_rows
        if rows >= _FOREST_EDGES:
            parts = [forest(parts)]
            rows = parts[0].num_rows
            if rows > _FOREST_EDGES // 2:
                yield parts[0]
                parts, rows = [], 0
    if rows:
        yield forest(parts)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; root is the smallest node reachable.

    ``edges`` has two long columns; direction, repeats and self-loops do not
    matter, and edges with a null end are ignored. Roots themselves are not
    listed. Tasks first reduce their edges to forests; then rounds of two star
    steps (each node's larger, then smaller neighbours move to its smallest
    one) run until nothing changes. The steps are an aggregate with map-side
    combine and a join, so a node with very many edges is split over tasks.
    """
    a, b = edges.columns
    named = edges.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root"))
    stars = written(named.dropna().mapInArrow(_forests, "node long, root long"), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("low"))
        low = dealt_out(low.select("hub", F.least("hub", "low").alias("low")))
        larger = (
            both.join(low, both["node"] == low["hub"])
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        least = larger.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("low"))
        moved = larger.join(dealt_out(least), larger["node"] == least["hub"]).where("root > low")
        smaller = moved.select(F.col("root").alias("node"), F.col("low").alias("root"))
        own = least.select(F.col("hub").alias("node"), F.col("low").alias("root"))
        stars = written(smaller.unionAll(own).distinct(), "links")
