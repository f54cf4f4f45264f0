"""Text quality by naive Bayes support vectors over words and writing patterns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import text_bytes, text_or_empty
from brightwell.llm.words import mixed, pieces, word_hashes

# Patterns of the writing have the first buckets, words and pairs of words the others.
PATTERN_BITS, WORD_BITS = 17, 18
BUCKETS = (1 << PATTERN_BITS) + (1 << WORD_BITS)
NGRAMS = (2, 4, 7)

_UPPER, _LOWER, _DIGIT, _AGAIN = 1, 2, 3, 4
_SYMBOL = np.arange(256, dtype=np.uint8)
_SYMBOL[65:91] = _UPPER
_SYMBOL[97:123] = _LOWER
_SYMBOL[128:] = _LOWER
_SYMBOL[48:58] = _DIGIT
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def pattern(data: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The text as it is written rather than what it says, one symbol a byte.

    Runs of capitals, of other letters and of digits become one symbol each, a
    word that repeats the one before begins with its own symbol, and
    punctuation and white space stay. ``starts`` and ``words`` are those of
    ``word_hashes``.
    """
    symbols = _SYMBOL[data]
    symbols[starts[1:][words[1:] == words[:-1]]] = _AGAIN
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != symbols[:-1]) | (symbols[1:] > _AGAIN)
    return symbols[keep]


def features(text: bytes) -> np.ndarray:
    """Sorted buckets of the words, pairs of neighbours and n-grams of the pattern that the text has anywhere."""
    there = np.zeros(BUCKETS, bool)
    there[0] = True
    for piece in pieces(text):
        data = np.frombuffer(piece, np.uint8)
        starts, words = word_hashes(_SMALL[data])
        symbols = pattern(data, starts, words).astype(np.uint64)
        for n in NGRAMS:
            if len(symbols) >= n:
                code = np.full(len(symbols) - n + 1, n, np.uint64)
                for k in range(n):
                    code = (code << np.uint64(8)) | symbols[k : len(symbols) - n + 1 + k]
                there[mixed(code) >> np.uint64(64 - PATTERN_BITS)] = True
        for code in (words, mixed(words[:-1] * np.uint64(3) + words[1:])):
            there[(code >> np.uint64(64 - WORD_BITS)) + np.uint64(1 << PATTERN_BITS)] = True
    return np.flatnonzero(there).astype(np.int32)


@dataclass
class QualityModel:
    """Weight of each n-gram bucket; ``scale`` holds its class log-count ratio."""

    weight: np.ndarray
    scale: np.ndarray

    def score(self, text: bytes) -> float:
        """How likely label 1 is, from 0 to 1."""
        found = features(text)
        norm = np.sqrt(np.square(self.scale[found]).sum()) or 1.0
        return float(1 / (1 + np.exp(-4 * self.weight[found].sum() / norm)))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 7) -> QualityModel:
    """Naive Bayes support vectors: ratios first, then a linear hinge-loss model.

    ``rows`` holds each text's n-gram buckets. Each indicator is scaled by the
    log ratio of its frequency in the two classes, rows are scaled to length 1,
    and dual coordinate descent fits the squared hinge loss, both classes
    weighing the same.
    """
    counts = np.ones((2, BUCKETS))
    for found, label in zip(rows, labels):
        counts[label, found] += 1
    totals = np.maximum(np.bincount(labels, minlength=2), 1) + 2
    scale = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    scale[0] = 1.0
    weight, dual = np.zeros(BUCKETS), np.zeros(len(rows))
    values = [scale[f] / (np.sqrt(np.square(scale[f]).sum()) or 1.0) for f in rows]
    ease = totals / (2 * cost * len(rows) + 1)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            sign, slack = 2.0 * labels[i] - 1, ease[labels[i]]
            gradient = sign * (weight[rows[i]] @ values[i]) - 1 + slack * dual[i]
            after = max(dual[i] - gradient / (1 + slack), 0.0)
            weight[rows[i]] += (after - dual[i]) * sign * values[i]
            dual[i] = after
    return QualityModel((weight * scale).astype(np.float32), scale.astype(np.float32))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit to rows with label 0 or 1; other rows are left out.

    The rows are gathered as n-gram buckets, so give it a bounded sample. With
    no rows, every text scores 0.5.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    rows = labelled.where(F.col(label_col).isin(0, 1))
    rows = rows.select(F.col(label_col).cast("int").alias("label"), text_or_empty(text_col).alias("text"))
    table = rows.mapInArrow(each, "label int, found array<int>").toArrow()
    labels = table.column("label").to_numpy().astype(np.int64)
    lists = table.column("found").combine_chunks()
    return fit([lists[i].values.to_numpy() for i in range(len(lists))], labels)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Each text's score from 0 to 1, higher where label 1 is likelier; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score((t or "").encode()) for t in texts], dtype="float64")

    return score(F.coalesce(text.cast("string"), F.lit("")))
