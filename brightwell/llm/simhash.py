"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwell.llm.components import components
from brightwell.llm.store import text_bytes, text_or_empty, whole_runs, written

BITS = 64
_HASHES_AT_ONCE = 1 << 16
_FINGERPRINTS_AT_ONCE = 4096


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The majority of each bit over the hashes of the text's word shingles.

    Repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        part = words[start : min(start + _HASHES_AT_ONCE, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp): each whole text's fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(each, "id long, fp long")


def _mask(bits) -> np.uint64:
    return np.uint64(sum(1 << int(b) for b in bits))


def _blocks(distance: int) -> list[np.ndarray]:
    """Blocks of bits to mask in turn; with an even distance none is needed."""
    return np.array_split(np.arange(BITS), 3) if distance % 2 else [np.arange(0)]


def _ball_keys(distance: int):
    """Task function: every variant of each fingerprint within half the distance.

    Half of an odd distance is no whole number of bits. So one block of bits is
    masked, each in turn: of two fingerprints that differ in it, what is left
    differs in an even number of bits at most, and balls of half that radius
    meet in a common variant.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(column), _FINGERPRINTS_AT_ONCE):
                fps = column[at : at + _FINGERPRINTS_AT_ONCE]
                for k, block in enumerate(_blocks(distance)):
                    flips = [0] + [_mask([b]) for b in np.setdiff1d(np.arange(BITS), block) if distance > 1]
                    variants = (fps[:, None] & ~_mask(block)) ^ np.array(flips, np.uint64)[None, :]
                    columns = (
                        np.full(variants.size, k, np.int8),
                        variants.ravel().view(np.int64),
                        np.repeat(fps, variants.shape[1]).view(np.int64),
                    )
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "variant", "fp"])

    return each


def _chain(group: np.ndarray, key: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """Pairs that link, one after the other, the fingerprints with equal group and key."""
    order = np.lexsort((fp, key, group))
    group, key, fp = group[order], key[order], fp[order]
    a, b = fp[:-1], fp[1:]
    near = (group[:-1] == group[1:]) & (key[:-1] == key[1:]) & (a != b) & (np.bitwise_count(a ^ b) <= distance)
    return np.stack([a[near], b[near]], axis=1)


def _links(distance: int):
    """Task function: links among the fingerprints that met in a variant.

    Outside the masked block they are a ball's diameter apart at most. They are
    compared inside it by clearing one of its bits, each in turn: those that
    agree then are all near each other, so a chain links them, and links grow
    with the members instead of their pairs. Fingerprints that differ only
    inside the block meet there once more: one bit cleared, another flipped.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["block", "variant"]):
            block = table.column("block").to_numpy()
            variant, fp = (table.column(c).to_numpy().view(np.uint64) for c in ("variant", "fp"))
            new = np.ones(len(fp), bool)
            new[1:] = (block[1:] != block[:-1]) | (variant[1:] != variant[:-1])
            run = np.cumsum(new)
            crowded = np.bincount(run)[run] > 1
            found = []
            for k, bits in enumerate(_blocks(distance)):
                mine = crowded & (block == k)
                group, member = run[mine], fp[mine]
                if not len(member):
                    continue
                if not len(bits):
                    found.append(_chain(group, group, member, distance))
                inside = member & _mask(bits)
                same = np.flatnonzero((member & ~_mask(bits)) == variant[mine])
                same = same[np.bincount(group[same], minlength=1)[group[same]] > 1]
                for bit in bits:
                    cleared = inside & ~_mask([bit])
                    found.append(_chain(group, cleared, member, distance))
                    if distance > 1 and len(same):
                        ball = np.array([0] + [_mask([b]) for b in bits if b != bit], np.uint64)
                        keys = (cleared[same][:, None] ^ ball[None, :]).ravel()
                        each_key = np.repeat(same, len(ball))
                        found.append(_chain(group[each_key], keys, member[each_key], distance))
            if found and len(pairs := np.unique(np.concatenate(found), axis=0)):
                ends = [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return each


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint, component_id.

    Documents are linked when their SimHash fingerprints differ in
    ``max_distance`` bits (1 to 3) or fewer; equal fingerprints are linked, too.
    ``component_id`` is the smallest id reachable by links. Rows with a null id
    are returned, but link nothing; theirs is null unless other documents have
    the same fingerprint.

    Only distinct fingerprints are compared, so copies cost one row each.
    """
    if max_distance not in (1, 2, 3):
        raise ValueError("max_distance must be 1, 2 or 3")
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id")).dropna()
    distinct = written(distinct, "distinct-fingerprints")

    keys = distinct.select("fp").mapInArrow(_ball_keys(max_distance), "block byte, variant long, fp long")
    met = keys.repartition("block", "variant").sortWithinPartitions("block", "variant")
    pairs = met.mapInArrow(_links(max_distance), "a long, b long").distinct()
    a, b = (distinct.select(F.col("fp").alias(c), F.col("first_id").alias(f"{c}_id")) for c in "ab")
    found = components(pairs.join(a, "a").join(b, "b").select("a_id", "b_id"))

    groups = distinct.join(found, distinct["first_id"] == found["node"], "left")
    groups = groups.select(F.col("fp").alias("group_fp"), F.coalesce("root", "first_id").alias("component_id"))
    return prints.join(groups, prints["fp"] == groups["group_fp"], "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )
