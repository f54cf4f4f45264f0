"""Packing token sequences into fixed windows by repeated length patterns."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brightwell.llm.store import text_or_empty, written
from brightwell.llm.tokens import encoder

_TRIPLES_PER_LENGTH = 24


@dataclass
class Slots:
    """Where pieces go: runs of sequences that share a place for one length.

    Pieces of a length are numbered from 0. Those from ``first`` up to the next
    run's ``first`` go to the sequences from ``sequence`` on, at ``offset``.
    Runs are sorted by length, then ``first``.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its number among those of its length."""
        begin = np.searchsorted(self.length, length)
        width = np.int64(1) << 50
        at = np.searchsorted(self.length * width + self.first, length * width + rank, side="right") - 1
        assert (at >= begin).all()
        return self.sequence[at] + rank - self.first[at], self.offset[at]


def length_patterns(window: int, lengths: np.ndarray) -> np.ndarray:
    """Triples of lengths that fill the window exactly; 0 stands for no piece.

    All pairs, and for each longest length a spread of the triples it allows.
    """
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    found = [(a, window - a, 0) for a in range((window + 1) // 2, window) if there[a] and there[window - a]]
    for a in range(window - 2, 0, -1):
        rest = window - a
        second = np.arange((rest + 1) // 2, min(a, rest - 1) + 1)
        second = second[there[second] & there[rest - second]] if there[a] else second[:0]
        step = max(1, len(second) // _TRIPLES_PER_LENGTH)
        found += [(a, int(b), rest - int(b)) for b in second[a % step :: step]]
    return np.array(found, np.int64).reshape(-1, 3)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often each pattern best matches the histogram.

    Multiplicative updates keep every count non-negative and never raise the error.
    """
    used = np.where(patterns > 0, 1.0, 0.0)
    target = counts.astype(float)
    target[0] = 0
    pull = (target[patterns] * used).sum(axis=1)
    fit = np.full(len(patterns), target.sum() / max(3 * len(patterns), 1))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (fit[:, None] * used).ravel(), minlength=len(counts))
        fit = fit * pull / np.maximum((made[patterns] * used).sum(axis=1), 1e-12)
    return fit


def plan(counts: np.ndarray) -> Slots:
    """Sequences for a histogram of piece lengths; its last index is the window.

    Patterns of two or three pieces that fill a window take the repeat counts
    that least squares gives them, rounded down to what is there. The rest is
    packed longest first, each time with the longest piece that still fits, a
    whole pattern as often as its lengths allow. The work depends on the number
    of lengths, not of documents.
    """
    window = len(counts) - 1
    left = counts.astype(np.int64).copy()
    runs: list[tuple[tuple[int, ...], int]] = []

    def take(pattern: tuple[int, ...], times: int) -> None:
        need = {n: pattern.count(n) for n in pattern}
        times = min(times, *(int(left[n]) // k for n, k in need.items()))
        if times > 0:
            runs.append((pattern, times))
            for n, k in need.items():
                left[n] -= k * times

    if left[window]:
        take((window,), int(left[window]))
    patterns = length_patterns(window, np.flatnonzero(left))
    if len(patterns):
        fit = repeat_counts(patterns, left)
        for at in np.argsort(-fit, kind="stable"):
            if fit[at] >= 1:
                take(tuple(int(n) for n in patterns[at] if n), int(fit[at]))
    while (there := np.flatnonzero(left)).size:
        pattern, room, spare = [], window, left.copy()
        while room and (fits := there[(there <= room) & (spare[there] > 0)]).size:
            longest = int(fits[-1])
            wanted = room - fits
            pairs = fits[(wanted > 0) & (spare[np.maximum(wanted, 0)] > (wanted == fits))] if pattern else fits[:0]
            chosen = int(pairs[-1]) if room not in fits and pairs.size else longest
            times = min(int(spare[chosen]), room // chosen) if chosen * 8 < window else 1
            pattern += [chosen] * times
            spare[chosen] -= times
            room -= chosen * times
        take(tuple(pattern), int(left.max()))

    rows, sequence, taken = [], 0, np.zeros(window + 1, np.int64)
    for pattern, times in runs:
        offset = 0
        for n in pattern:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*(np.ascontiguousarray(c) for c in table.T), sequence)


def _cut(path: str, end_id: int, window: int):
    """Task function: each document's pieces, numbered by length within the task."""
    end = np.array([end_id], np.uint32).tobytes()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(path).encode(t.as_py() for t in batch.column(1))):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range(size % window or window, size + 1, window)]
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, k, start, stop - start, zlib.crc32(memoryview(ids)[4 * start : 4 * stop]), task, seen[stop - start]))
                    seen[stop - start] += 1
            columns = zip(*rows) if rows else [[]] * len(_PIECE_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES)], _PIECE_NAMES)

    return each


_PIECE_NAMES = ["id", "piece", "start", "length", "ids_crc32", "task", "number"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
_PIECE_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long, task int, number long"


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    window: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its text's ids and ``end_id``; a null text has the end id
    alone. Documents longer than the window are cut into whole windows; the
    first piece takes what is over. Rows that repeat an id are documents of
    their own. ``tokenizer`` is the path of a tokenizer file on every machine.
    ``ids_crc32`` covers a piece's ids as unsigned 32-bit little-endian integers.

    One pass encodes the texts. The plan is made from the histogram of piece
    lengths, which has at most ``window`` entries whatever the input's size;
    pieces then find their places by their number among those of equal length.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    pieces = written(rows.mapInArrow(_cut(tokenizer, end_id, window), _PIECE_SCHEMA), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    per_task = written(per_task, "piece-lengths")
    counts = np.zeros(window + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    slots = plan(counts)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select(
        F.col("task").alias("in_task"),
        F.col("length").alias("of_length"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    same = (pieces["task"] == starts["in_task"]) & (pieces["length"] == starts["of_length"])
    ranked = pieces.join(starts, same).withColumn("rank", F.col("earlier") + F.col("number"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = slots.place(length, rank)
            kept = [batch.column(c) for c in _PIECE_NAMES[:5]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*_PIECE_NAMES[:5], "sequence_id", "offset"])

    columns = ranked.select(*_PIECE_NAMES[:5], "rank")
    result = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return columns.mapInArrow(placed, result).withColumnRenamed("id", id_col)
