"""Quality, mixing and packing: held-out accuracy, reached targets, exact round trips."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brightwell.llm import mixing, packing, quality, queries, toxicity, words
from brightwell.llm.tokens import encoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, score double, id string, n int"
ODD = [(1, None, None), (2, "", "en"), (2, "", "en"), (None, "two words", "en"), (4, "long word " * 40_000, "de"), (5, " \n ", None)]


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, g, 0.0, "x", 1) for i, t, g in rows], SCHEMA)


def test_quality_on_held_out_documents(spark, sf001):
    found = queries.document_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out and quality is not null").select("predicted", "quality").collect()
    assert sum(p == q for p, q in rows) >= 0.95 * len(rows) > 50
    assert found.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()


def test_quality_sees_words():
    """Texts of one shape differ if their words do; the fit agrees with plain gradient descent on the same loss."""
    random = np.random.default_rng(5)
    good, bad = "cat dog cow hen pig".split(), "zip zap zop zup zep".split()
    labels = np.arange(80) % 2
    texts = [" ".join(random.choice(good if label else bad, 12)).encode() for label in labels]
    rows = [quality.features(t) for t in texts]
    model = quality.fit(rows, labels, epochs=200)
    assert model.score(b"pig hen cow") > 0.6 > 0.4 > model.score(b"zep zup zop")

    values = np.zeros((len(rows), quality.BUCKETS))
    for at, found in enumerate(rows):
        values[at, found] = model.scale[found] / np.sqrt(np.square(model.scale[found]).sum())
    values = values[:, used := np.flatnonzero(values.any(axis=0))]
    sign, cost = 2.0 * labels - 1, (2 * len(rows) + 1) / 2 / (np.bincount(labels)[labels] + 2)
    weight = np.zeros(len(used))
    for _ in range(20_000):
        short = np.maximum(1 - sign * (values @ weight), 0)
        weight -= 0.002 * (weight - 2 * (cost * sign * short) @ values)
    assert model.weight[used] == pytest.approx(weight * model.scale[used], abs=1e-3)


def test_quality_of_odd_rows(spark):
    good = [(i, f"Plain words make line {i}.", None) for i in range(30)]
    bad = [(i, f"BUY!! NOW!! ONLY!! {i}!!", None) for i in range(30, 60)]
    labelled = table(spark, good + bad).withColumn("quality", (F.col("doc_id") < 30).cast("int"))
    for rows in (labelled, labelled.where("quality = 1"), labelled.limit(0)):
        model = quality.train(rows)
        got = table(spark, ODD).select(quality.quality_score(F.col("text"), model).alias("s")).collect()
        assert len(got) == len(ODD) and all(0 <= r.s <= 1 for r in got)
    model = quality.train(labelled)
    assert model.score(b"These words are plain.") > 0.5 > model.score(b"CALL!! ME!! NOW!!")


def test_text_is_cut_only_before_white_space():
    text = b"ab cde\tf\n" * 50 + b"x" * 100
    for size in (1, 7, 64, 10_000):
        parts = words.pieces(text, size)
        assert b"".join(parts) == text and [w for p in parts for w in p.split()] == text.split()
    assert words.pieces(b"") == [b""]


def test_equal_words_have_equal_hashes():
    data = np.frombuffer(b" one two one\n\x00a a two\x00 two", np.uint8)
    starts, hashes = words.word_hashes(data)
    assert starts.tolist() == [1, 5, 9, 13, 16, 18, 23]
    assert (hashes[0], hashes[1]) == (hashes[2], hashes[6]) and len(set(hashes.tolist())) == 5


def test_hashing_takes_little_more_memory_than_places_and_hashes():
    data = np.frombuffer(b"  " + b"word another " * 300_000 + b"x" * 70_000 + b" word", np.uint8)
    tracemalloc.start()
    starts, hashes = words.word_hashes(data)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(starts) == 600_002 and len(set(hashes.tolist())) == 3 and hashes[0] == hashes[-1] == hashes[300_000]
    assert most < 16 * len(data)


def test_rates_reach_the_targets(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = mixing.train_domains(docs)
    for options in ({}, {"keep_all": True, "evenness": 0.3}, {"weights": {"en": 0.1, "de": 0.6, "fr": 0.3}}):
        mixture = mixing.fit_mixture(docs, model, **options)
        rows = mixing.document_rates(docs, mixture).collect()
        lowest = 1 if "keep_all" in options else 0
        assert len(rows) == docs.count() and min(r.rate for r in rows) >= lowest
        totals = sum(r.n_tokens * r.rate * np.array(r.posteriors) for r in rows)
        assert np.abs(totals - mixture.targets).max() < 0.01 * mixture.targets.sum()
        assert abs(sum(r.n_copies * r.n_tokens for r in rows) / mixture.targets.sum() - 1) < 0.15


def test_mixing_keeps_columns_and_odd_rows(spark):
    docs = table(spark, ODD)
    model = mixing.train_domains(docs)
    mixture = mixing.fit_mixture(docs, model, keep_all=True)
    assert mixing.document_rates(docs, mixture).count() == len(ODD)
    repeated = mixing.mixed_documents(docs, mixture)
    assert repeated.schema.names == docs.schema.names and repeated.distinct().count() == len(ODD) - 1
    none = docs.limit(0)
    mixture = mixing.fit_mixture(none, mixing.train_domains(none))
    assert mixing.document_rates(none, mixture).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_encoder_agrees_with_the_tokenizer(tokenizer):
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "a", "b's", "'t", "<|endoftext|>", "é", "1", "!", ".", ",", "\x1c", "\x85", "\xa0", "\u3000", "日本", "\r\n"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 9))) for _ in range(3000)]
    for text, ids in zip(texts, encoder(tokenizer_path()).encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def check_packing(rows, texts, tokenizer, window=1024):
    """Every document's pieces hold its ids, and sequences have neither gaps nor overlaps."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // window)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == window for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
    return len(by_sequence)


def test_packing_of_whole_documents(spark, sf001, tokenizer):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = packing.pack(docs.repartition(5), tokenizer_path()).collect()
    used = check_packing(rows, dict(docs.select("doc_id", "text").collect()), tokenizer)
    assert used <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def test_packing_of_odd_rows(spark, tokenizer):
    rows = packing.pack(table(spark, ODD), tokenizer_path(), window=64).collect()
    assert sum(r.doc_id == 2 for r in rows) == 2
    assert packing.pack(table(spark, []), tokenizer_path()).collect() == []


def test_plan_fills_windows():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 65, 5000), np.full(999, 1), np.full(7, 40), rng.integers(30, 64, 50), np.array([64, 64, 1])):
        counts = np.bincount(lengths, minlength=65)
        slots = packing.plan(counts)
        length = np.repeat(np.arange(65), counts)
        rank = np.concatenate([np.arange(c) for c in counts])
        sequence, offset = slots.place(length, rank)
        filled = np.zeros((slots.sequences, 64), int)
        for n, s, o in zip(length, sequence, offset):
            filled[s, o : o + n] += 1
        assert filled.max() == 1 and (np.diff(filled, axis=1) <= 0).all() and filled[:, 0].all()


def test_toxicity_on_held_out_documents(spark, sf001):
    found = queries.document_toxicity(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out and toxic is not null").select("predicted", "toxic").collect()
    assert sum(p == q for p, q in rows) >= 0.93 * len(rows) > 50
    assert found.count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()


def test_toxicity_of_odd_rows(spark):
    """The rude sentences are made up for the test."""
    rude = [(i, f"Listen you utter blockhead number {i}", None) for i in range(40)]
    kind = [(i, f"Listen to the pleasant music number {i}", None) for i in range(40, 80)]
    labelled = table(spark, rude + kind).withColumn("toxic", (F.col("doc_id") < 40).cast("int"))
    model = toxicity.train(labelled)
    said = table(spark, [(1, "What a blockhead you are", "en"), (2, "What pleasant music", "en"), (3, "You bl0ckhead", "en")])
    scores = {r.doc_id: r.score for r in toxicity.toxicity(said, model).collect()}
    assert scores[1] > 0.5 > scores[2] and model.lexicon.features("You bl0ckhead")[4] == 0.5
    for fitted in (model, toxicity.train(labelled.where("toxic = 1")), toxicity.train(labelled.limit(0))):
        rows = toxicity.toxicity(table(spark, ODD), fitted).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
