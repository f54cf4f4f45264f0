"""Near-duplicate vectors by spherical-cap filters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwell.llm.components import components, smallest_reachable
from brightwell.llm.store import dealt_out, whole_runs, written

CODES = 16
CODEWORDS = 64
_BLOCK = 1024
_AT_ONCE = 2048


def _turn(random: np.random.Generator, size: int) -> np.ndarray:
    return np.linalg.qr(random.standard_normal((size, size)))[0]


@lru_cache(maxsize=8)
def codes(dimensions: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Random product codes: for each, the codewords of both halves of a rotated vector.

    A half's codewords are the axes of random rotations, both ways. Several codes
    with rotations of their own keep any one split of the components from
    leaving a vector with few filters.
    """
    random = np.random.default_rng(dimensions)
    cut = dimensions - dimensions // 2
    found = []
    for _ in range(CODES):
        whole, halves = _turn(random, dimensions), []
        for part in (whole[:, :cut], whole[:, cut:]):
            size = part.shape[1]
            axes = [part @ _turn(random, size) for _ in range(-(-CODEWORDS // (2 * size)))] if size else [np.zeros((dimensions, 1))]
            both = np.concatenate([np.concatenate([a, -a], axis=1) for a in axes], axis=1)
            halves.append(both[:, :CODEWORDS])
        found.append((halves[0], halves[1]))
    return found


def cap_height(filters: int, similarity: float, shared: float) -> float:
    """Standard deviations a filter must be exceeded by.

    The highest cap at which two vectors of the given cosine still share
    ``shared`` filters on average, taking products with random directions as normal.
    """
    x = np.linspace(0, 9, 1801)
    density = np.exp(-x * x / 2) / np.sqrt(2 * np.pi)
    tail = density[::-1].cumsum()[::-1] * (x[1] - x[0])
    spread = np.sqrt(1 - similarity * similarity)
    for height in np.arange(6.0, 0.0, -0.02):
        above = x >= height
        other = np.interp((height - similarity * x[above]) / spread, np.concatenate([-x[:0:-1], x]), np.concatenate([1 - tail[:0:-1], tail]))
        if filters * (density[above] * other).sum() * (x[1] - x[0]) >= shared:
            return float(height)
    return 0.0


def exceeded_filters(vectors: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter), sorted, for every filter direction whose cap holds the unit vector.

    A direction is one codeword for each half; only codewords that can reach the
    height with the best of the other half are looked at further.
    """
    need = height * np.sqrt(2 / vectors.shape[1])
    rows, filters = [], []
    for k, (left, right) in enumerate(codes(vectors.shape[1])):
        left, right = vectors @ left, vectors @ right
        row, first = np.nonzero(left >= need - right.max(axis=1)[:, None])
        at, second = np.nonzero(right[row] >= (need - left[row, first])[:, None])
        rows.append(row[at])
        filters.append((k * CODEWORDS + first[at]) * CODEWORDS + second)
    row, found = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((found, row))
    return row[order], found[order]


def _values(column, size: int) -> np.ndarray:
    """Packed vectors as rows; they come in single or double precision, as the table has them."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.float32 if len(raw[0]) == 4 * size else np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision, scaled to length 1 without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filtered(batches: Iterator[pa.RecordBatch], similarity: float, shared: float):
    """For each group of equally long vectors: their table rows, ids of filters and bounds of each row's."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            mine = np.flatnonzero(sizes == size)
            height = cap_height(CODES * CODEWORDS**2, similarity, shared)
            for start in range(0, len(mine), _AT_ONCE):
                rows = batch.take(pa.array(mine[start : start + _AT_ONCE]))
                vectors = _values(rows.column("vector"), int(size))
                row, found = exceeded_filters(_unit(vectors), height)
                yield int(size), rows, found.astype(np.int32), np.searchsorted(row, np.arange(rows.num_rows + 1))


def _cell_links(table: pa.Table, size: int, filter_id: int, similarity: float):
    """Links among the vectors of one filter: (ids, links counted here, smallest linked id).

    A pair may meet in several filters; the one with the smallest number counts it.
    """
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    own, other = table.column("own").to_numpy(), table.column("other").to_numpy()
    unit = _unit(_values(table.column("vector"), size))
    near = unit @ unit.T >= similarity
    np.fill_diagonal(near, False)
    if own[0] != other[0] or (own != own[0]).any():
        near &= own[:, None] != own[None, :]
    linked = np.flatnonzero(near.any(axis=1))
    if not len(linked):
        return None
    near, ids, copies = near[np.ix_(linked, linked)], ids[linked], copies[linked]
    filters = table.column("filters").combine_chunks().take(pa.array(linked))
    row = np.repeat(np.arange(len(linked)), np.diff(filters.offsets.to_numpy()))
    known, column = np.unique(filters.flatten().to_numpy(), return_inverse=True)
    earlier = known[column] < filter_id
    there = np.zeros((len(linked), len(known)), np.float32)
    there[row[earlier], column[earlier]] = 1
    there = there[:, there.sum(axis=0) > 1]
    counted = (near & (there @ there.T == 0)) @ copies
    a, b = np.nonzero(near)
    node, root = smallest_reachable(ids[a], ids[b])
    return ids, counted, root[np.searchsorted(node, ids)]


def near_duplicate_vectors(
    vectors: DataFrame,
    similarity: float = 0.9,
    shared_filters: float = 20.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id, kept.

    Vectors are linked when their cosine in double precision is at least
    ``similarity``. ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest id reachable by links. A vector that is
    null, empty or zero, or holds a null or non-finite component, is linked with
    nothing; nor are vectors of different lengths, or rows with a null id.

    Every vector goes to all filters (directions) that it exceeds; those that
    share a filter are compared. Pairs at the lowest similarity share
    ``shared_filters`` filters on average, closer ones more, so few are missed;
    more filters miss fewer. Equal vectors are compared once. A filter with very
    many vectors is compared in pairs of blocks, each in a task of its own size.
    """
    single = vectors.schema[vector_col].dataType.elementType.typeName() == "float"
    value = F.col(vector_col).cast("array<float>" if single else "array<double>")
    fit = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    named = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v"))
    named = named.select("id", F.when(F.col("id").isNotNull() & fit, F.col("v")).alias("v"))
    equal = named.where("v is not null").groupBy("v").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.asarray(v.values).tobytes() for v in batch.column(2)]
            size = np.array([len(v) // (4 if single else 8) for v in values], np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(size), pa.array(values, pa.binary())], ["id", "copies", "size", "vector"])

    distinct = equal.select("first_id", "copies", "v").mapInArrow(packed, "id long, copies long, size int, vector binary")
    distinct = written(distinct, "distinct-vectors")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, _, found, _ in _filtered(batches, similarity, shared_filters):
            name, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(name), size, np.int32)), pa.array(name), pa.array(n)], ["size", "filter", "n"])

    crowded = distinct.mapInArrow(counts, "size int, filter int, n long").groupBy("size", "filter").agg(F.sum("n").alias("n"))
    blocks = {(r.size, r.filter): -(-r.n // _BLOCK) for r in crowded.select(F.col("size"), F.col("filter"), "n").where(F.col("n") > _BLOCK).collect()}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, rows, found, bounds in _filtered(batches, similarity, shared_filters):
            ids = rows.column("id").to_numpy()
            row = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            parts = np.array([blocks.get((size, int(f)), 1) for f in found], np.int64)
            own = (ids[row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
            again = np.repeat(np.arange(len(row)), parts)
            partner = np.arange(len(again)) - np.repeat(np.cumsum(parts) - parts, parts)
            own = own[again]
            filters = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found))
            for start in range(0, len(again), _AT_ONCE):
                some = slice(start, start + _AT_ONCE)
                at = pa.array(row[again[some]])
                low, high = np.minimum(own[some], partner[some]), np.maximum(own[some], partner[some])
                columns = [pa.array(np.full(len(at), size, np.int32)), pa.array(found[again[some]]), pa.array(low), pa.array(high), pa.array(own[some]), pa.array(partner[some])]
                columns += [rows.column("id").take(at), rows.column("copies").take(at), rows.column("vector").take(at), filters.take(at)]
                yield pa.RecordBatch.from_arrays(columns, ["size", "filter", "low", "high", "own", "other", "id", "copies", "vector", "filters"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["size", "filter", "low", "high"]
        for table in whole_runs(batches, keys):
            columns = [table.column(k).to_numpy() for k in keys]
            new = np.ones(table.num_rows + 1, bool)
            new[1:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            starts = np.flatnonzero(new)
            for start, stop in zip(starts, starts[1:]):
                if stop - start > 1:
                    found = _cell_links(table.slice(start, stop - start), int(columns[0][start]), int(columns[1][start]), similarity)
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "links", "root"])

    schema = "size int, filter int, low long, high long, own long, other long, id long, copies long, vector binary, filters array<int>"
    cells = distinct.mapInArrow(dealt, schema).repartition("size", "filter", "low", "high")
    cells = cells.sortWithinPartitions("size", "filter", "low", "high")
    found = written(cells.mapInArrow(links, "node long, links long, root long"), "vector-links")

    counted = found.groupBy(F.col("node").alias("linked_id")).agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "root"))
    groups = equal.join(counted, F.col("first_id") == F.col("linked_id"), "left").join(roots, F.col("first_id") == F.col("node"), "left")
    groups = groups.select(
        F.col("v").alias("group_v"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first_id").alias("component_id"),
    )
    joined = named.join(dealt_out(groups), F.col("v") == F.col("group_v"), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
