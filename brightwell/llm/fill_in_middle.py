"""Documents rearranged so that a model learns to fill in their middle.

A text is cut into units, each a word with the white space before it. Two cuts
make a prefix, a middle and a suffix, and the middle moves to the end behind
markers. Whole batches of texts are cut and joined by ``pyarrow.compute``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_WHITE = r"\x20\x09-\x0D"
# A byte that UTF-8 never uses marks the cuts.
_CUT = b"\xff"
# Text bytes handled at once; a longer text is handled alone.
_BYTES_AT_ONCE = 1 << 23
_COLUMNS = ["id", "n", "form", "output", "prefix_chars", "middle_chars"]


def unit_lists(texts: pa.Array) -> pa.Array:
    """Each text's units; an empty text has none. Joined, they are the text."""
    marked = pc.replace_substring_regex(texts, pattern=rf"([^{_WHITE}])([{_WHITE}])".encode(), replacement=rb"\1" + _CUT + rb"\2")
    lists = pc.split_pattern(marked, pattern=_CUT)
    if not pc.any(pc.equal(pc.binary_length(texts), 0)).as_py():
        return lists
    units, parents = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(units), 0)
    counts = np.bincount(parents.filter(full).to_numpy(), minlength=len(texts))
    return _lists(units.filter(full), counts)


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)])
    kind = pa.LargeListArray if offsets[-1] > np.iinfo(np.int32).max else pa.ListArray
    return kind.from_arrays(pa.array(offsets, pa.int64() if kind is pa.LargeListArray else pa.int32()), values)


def three_parts(lists: pa.Array, first_cut: np.ndarray, second_cut: np.ndarray) -> list[pa.Array]:
    """The joined units before the first cut, between the cuts, and after the second."""
    units, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    ordinals = np.arange(len(units)) - (np.cumsum(lengths) - lengths)[parents]
    roles = (ordinals >= first_cut[parents]).astype(np.int8) + (ordinals >= second_cut[parents])
    counts = [first_cut, second_cut - first_cut, lengths - second_cut]
    empty = pa.scalar(b"", units.type)
    return [pc.binary_join(_lists(units.filter(pa.array(roles == role)), counts[role]), empty) for role in range(3)]


def _characters(part: pa.Array) -> pa.Array:
    return pc.cast(pc.utf8_length(part.cast(pa.large_string())), pa.int64())


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text").cast(pa.large_binary())
    forms = batch.column("form")
    lists = unit_lists(texts)
    n = pc.list_value_length(lists).to_numpy().astype(np.int64)
    moved = pc.not_equal(forms, PLAIN)
    cuts = np.sort(np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("draw1", "draw2")]), axis=0)
    rows = np.flatnonzero(moved.to_numpy(zero_copy_only=False))
    prefix, middle, suffix = three_parts(lists.take(pa.array(rows)), cuts[0][rows], cuts[1][rows])

    def joined(*pieces: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*[pa.scalar(p.encode(), pa.large_binary()) if isinstance(p, str) else p for p in pieces], pa.scalar(b"", pa.large_binary()))

    psm = joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    spm = joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    output = pc.replace_with_mask(texts, moved, pc.if_else(pc.equal(forms.filter(moved), SPM), spm, psm))
    unset = pa.nulls(len(texts), pa.int64())
    lengths = [pc.replace_with_mask(unset, moved, _characters(part)) for part in (prefix, middle)]
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), forms, output.cast(pa.string()), *lengths], _COLUMNS)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of bounded text size."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    parts = np.cumsum(sizes, dtype=np.int64) // _BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            yield _rearranged(part)


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 42,
    share: int = 50,
    spm_share: int = 80,
) -> DataFrame:
    """One row per document: id, ``n`` (units), ``form, output, prefix_chars, middle_chars``.

    ``share`` percent of texts are rearranged, ``spm_share`` percent of these with
    the suffix first. Form and cuts depend on the seed and the id alone, so repeated
    ids are treated alike and a re-run gives the same result. A null text counts as
    empty. Empty texts and those that hold a marker stay plain, with null lengths.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(F.col("digest"), 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), digest.alias("digest"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (
        F.when((F.col("text") == "") | marked | (draws[2] % 100 >= share), PLAIN)
        .when(draws[3] % 100 < spm_share, SPM)
        .otherwise(PSM)
    )
    rows = rows.select("id", "text", form.alias("form"), draws[0].alias("draw1"), draws[1].alias("draw2"))
    numbers = [T.StructField(c, T.LongType()) for c in ("prefix_chars", "middle_chars")]
    schema = T.StructType(
        [
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("form", T.StringType()),
            T.StructField("output", T.StringType()),
            *numbers,
        ]
    )
    return rows.mapInArrow(_rearrange, schema).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged output was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    first, second = F.when(form == SPM, parts[2]).otherwise(parts[1]), F.when(form == SPM, parts[1]).otherwise(parts[2])
    return F.when(form == PLAIN, output).otherwise(F.concat(first, parts[3], second))
