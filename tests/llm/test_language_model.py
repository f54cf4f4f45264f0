"""The language model against plain counts, and its probabilities as a distribution."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from brightwell.llm import language_model as lm
from brightwell.llm import queries
from brightwell.llm.store import written
from brightwell.workspace import shared_root


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [None]


def test_scores_of_all_documents(spark, sf001):
    texts = dict(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect())
    got = {r.doc_id: r for r in queries.document_likelihoods(spark, sf001).collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in texts.items() if i not in held for w in tokens(t))
    total = sum(counts.values())
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words, r = tokens(text), got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held, len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    size = sum(got[i].n_tokens for i in held)
    assert sum(got[i].score for i in held) / size > sum(got[i].base_score for i in held) / size + 0.02


def test_probabilities_add_up(spark):
    drawn = np.random.default_rng(3).zipf(1.3, (400, 100)) % 5000
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in row)) for i, row in enumerate(drawn.tolist())], "doc_id long, text string")
    model = lm.train(docs)
    words = ["w1", "w2", "", "w77", "never"]
    found = lm.score(spark.createDataFrame([(i, "a " + w) for i, w in enumerate(words)], "doc_id long, text string"), model)
    assert found.count() == len(words)
    ask, parent, total, gain = {}, {}, {}, {}
    for r in model.values.collect():
        ask.update(zip(r.word, r.ask))
        parent.update(zip(r.word, r.likely))
        total.update(zip(r.word, r["count"]))
        gain.update(zip(r.pair, r.gain))
    known = np.array(list(parent), np.int64).view(np.uint64)
    unknown = model.totals.parent(np.zeros(1), np.zeros(1))[0]
    by_size = sorted(total, key=total.get)
    for context in {*by_size[-5:], *by_size[:: len(by_size) // 40]}:
        pairs = lm.pair_hashes(known, np.full(1, context, np.int64).view(np.uint64)).view(np.int64).tolist()
        likely = sum(10 ** (p + gain.get(k, 0)) for p, k in zip(parent.values(), pairs))
        assert 10 ** ask[context] * (likely + unknown) == pytest.approx(1, abs=0.001)


def test_every_word_is_a_context_of_its_own(spark):
    """Words that always follow one other word are likely after it, however many such words there are."""
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat(concat('a', id, ' b', id, ' '), 20) as text")
    found = lm.score(docs, lm.train(docs)).selectExpr("sum(score) / sum(n_tokens) as mean").first()
    assert found["mean"] > -0.45


def test_training_leaves_only_the_model(spark):
    """Tables on the way to the model are as large as it is, so they go before texts are scored."""
    docs = spark.createDataFrame([(1, "a b a b"), (2, "b c")], "doc_id long, text string")
    folder = re.sub("^file:/*", "/", shared_root(spark))
    before = set(os.listdir(folder))
    lm.train(docs)
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["word-values"]


def test_rows_stay_small(spark, monkeypatch):
    """Executors hold rows several times over, so a row must not grow with the number of words."""
    tables = {}

    @contextmanager
    def kept(spark):
        yield lambda df, label, *_: tables.setdefault(label, written(df, label))

    monkeypatch.setattr(lm, "passing_tables", kept)
    docs = spark.range(300).selectExpr("id as doc_id", "array_join(transform(sequence(0, 999), k -> concat('w', id * 1000 + k)), ' ') as text")
    model = lm.train(docs)
    found = tables["word-counts"].selectExpr("sum(length(context)) / 8 as entries", "max(length(context)) / 8 as most").first()
    assert found["entries"] == 300_300 and found["most"] <= 17_000
    assert lm.score(docs, model).selectExpr("sum(n_known) as known").first()["known"] == 300_300


def test_runs_of_keys_in_any_order():
    """A task may read several files, whose shards are in no order."""
    batches = [pa.RecordBatch.from_pydict({"shard": s, "part": p}) for s, p in (([5, 5, 2], [0, 1, 0]), ([2, 7], [1, 0]), ([3], [0]))]
    got = [(key, table.column("part").to_pylist()) for key, table in lm._runs(iter(batches), "shard")]
    assert got == [(5, [0, 1]), (2, [0, 1]), (7, [0]), (3, [0])]


def test_packed_pairs_come_back():
    random = np.random.default_rng(1)
    for size in (0, 1, 2, 300, 100_000):
        pairs = np.sort(lm.pair_hashes(random.integers(0, 1 << 62, size).astype(np.uint64), np.zeros(size, np.uint64)))
        assert lm.unpacked(lm.packed(pairs)).tolist() == pairs.tolist()


def test_tables_follow_the_restaurant_process():
    """Mean number of tables against exact probabilities, for few and many customers."""
    random = np.random.default_rng(0)
    for count, weight, discount in ((1, 0.5, 0.5), (10, 2.0, 0.3), (300, 1.5, 0.6)):
        tables = np.zeros(count + 2)
        tables[1] = 1.0
        for n in range(1, count):
            k = np.arange(count + 2)
            new = weight / (weight + np.maximum(n - discount * k, 0))
            tables = tables * (1 - new) + np.concatenate([[0], (tables * new)[:-1]])
        drawn = lm.seat(np.full(4000, count), np.full(4000, weight), discount, random)
        assert drawn.mean() == pytest.approx((tables * np.arange(count + 2)).sum(), rel=0.05)


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "same words", 3), (3, "same words", 3), (None, "no id", 4), (None, None, 5), (4, "very long " * 300_000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int").selectExpr("*", "1 as shard", "'x' as word")
    model = lm.train(docs)
    got = sorted((str(r.doc_id), r.n_tokens) for r in lm.score(docs, model).collect())
    assert got == [("1", 1), ("2", 1), ("3", 3), ("3", 3), ("4", 600_001), ("None", 1), ("None", 3)]
    none = docs.limit(0)
    assert lm.score(none, lm.train(none)).collect() == []
    unknown = lm.score(docs, lm.train(none)).collect()
    assert len(unknown) == 7 and all(r.n_known == 0 and math.isfinite(r.score) for r in unknown)
