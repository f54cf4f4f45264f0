"""Toxicity of whole texts: boosted trees over a few dense features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwell.llm.store import text_or_empty, written

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre tú ti tus usted ustedes vos".split()
)
# Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!*", "oleastasi ", "*")
STEMS = (4, 5, 6, 7)
FEATURES = (
    "lexicon_density",
    "lexicon_words",
    "strongest_word",
    "near_second_person",
    "disguised_density",
    "mixed_characters",
    "capitals",
    "marks",
    "log_words",
)
_WORD = re.compile(r"[^\s.,;:?\"()\[\]]+")
_NEAR = 6


def entries(word: str) -> list[str]:
    """The word and its stems, which are marked with a dash."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


@dataclass
class Lexicon:
    """Weight of each word and stem that marks toxic texts."""

    weight: dict[str, float]

    def weigh(self, word: str) -> float:
        weight = self.weight
        return max(weight.get(word, 0.0), *(weight.get(word[:n] + "-", 0.0) for n in STEMS))

    def features(self, text: str) -> list[float]:
        """One value for each of FEATURES; all 0 for a text without words."""
        words = _WORD.findall(text.lower())
        if not words:
            return [0.0] * len(FEATURES)
        known = set(words)
        found = {w: x for w in known if (x := self.weigh(w))}
        odd = {w for w in known if not w.isalpha() and any(c.isalpha() for c in w)}
        hidden = {w for w in odd - found.keys() if self.weigh(w.translate(DISGUISE))}
        hits = [i for i, w in enumerate(words) if w in found or w in hidden] if found or hidden else []
        addressed = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON] if hits else [], np.int64)
        near = 0
        if hits and len(addressed):
            at = np.searchsorted(addressed, hits)
            after = np.append(addressed, 1 << 60)[at] - hits
            before = hits - np.insert(addressed, 0, -(1 << 60))[at]
            near = int((np.minimum(after, before) <= _NEAR).sum())
        n = len(words)
        return [
            len(hits) / n,
            float(len(hits)),
            max(found.values(), default=0.0),
            near / n,
            sum(words.count(w) for w in hidden) / n,
            len(odd) / len(known),
            sum(map(str.isupper, text)) / len(text),
            (text.count("!") + text.count("?")) / len(text),
            float(np.log1p(n)),
        ]


def learn_lexicon(labelled: DataFrame, size: int = 5000, least_texts: int = 3) -> Lexicon:
    """The words and stems most typical of toxic texts.

    ``labelled`` has columns text and label. Counts are numbers of texts; the
    weight is the log ratio of the two classes' shares, and only entries at
    least e^2 times as frequent in toxic texts are taken, ``size`` of them at most.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[label].update({e for w in set(_WORD.findall(text.lower())) for e in entries(w)})
        for label, found in enumerate(counts):
            if found:
                columns = [pa.array(c) for c in (list(found), [label] * len(found), list(found.values()))]
                yield pa.RecordBatch.from_arrays(columns, ["entry", "label", "n"])

    totals = dict(labelled.groupBy("label").count().collect())
    found = labelled.select("label", "text").mapInArrow(each, "entry string, label long, n long").groupBy("entry")
    found = found.agg(*(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)))
    shares = [(F.col(f"n{k}") + 0.5) / F.lit(totals.get(k, 0) + 1.0) for k in (0, 1)]
    found = found.withColumn("weight", F.log(shares[1] / shares[0])).where((F.col("n1") >= least_texts) & (F.col("weight") > 2))
    best = found.orderBy(F.desc(F.col("n1") * F.col("weight")), "entry").limit(size)
    return Lexicon({r.entry: r.weight for r in best.select("entry", "weight").collect()})


@dataclass
class ToxicityModel:
    """Features' lexicon, boosted trees, and the calibration of their output."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def features(self, text: Column) -> Column:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            return pd.Series([lexicon.features(t or "") for t in texts], dtype=object)

        return features(F.coalesce(text.cast("string"), F.lit("")))


def _raw_score(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(rows.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit to rows with label 0 or 1; other rows are left out.

    A quarter of the rows, chosen by their text, is kept from the trees and
    calibrates their scores. With one class only, every text gets that class's
    score; with no rows, 0.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    rows = written(rows.select(F.col(label_col).cast("long").alias("label"), text_or_empty(text_col).alias("text")), "labelled")
    totals = dict(rows.groupBy("label").count().collect())
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    model = ToxicityModel(Lexicon({}), None, None, share)
    if len(totals) < 2:
        return model
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model.lexicon = learn_lexicon(rows.where(~held))
    dense = written(rows.select(F.col("label").cast("double").alias("label"), model.features(F.col("text")).alias("features"), held.alias("held")), "features")
    fit = dense.where(~F.col("held")).withColumn("vector", array_to_vector("features")).coalesce(4)
    if fit.select("label").distinct().count() < 2:
        return model
    booster = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7)
    model.trees = booster.fit(fit)
    checked = _raw_score(dense.where("held"), model.trees).select("raw", "label")
    if checked.head():
        model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(checked)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and score, from 0 to 1; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model.trees is None:
        return rows.select(F.col("id").alias(id_col), F.lit(model.share).alias("score"))
    scored = _raw_score(rows.select("id", model.features(F.col("text")).alias("features")), model.trees).select("id", "raw")
    if model.calibration is None:
        return scored.select(F.col("id").alias(id_col), F.col("raw").alias("score"))
    scored = model.calibration.transform(scored)
    return scored.select(F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
