"""Token files: exact round trips, and queries against plain lists."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from brightwell.llm import tokens, wavelet
from brightwell.llm.tokens import Encoder, tokenizer_path
from brightwell.llm.wavelet import WaveletMatrix
from brightwell.workspace import new_dir


@pytest.mark.parametrize("size,highest", [(0, 1), (1, 1), (64, 2), (1000, 300), (5000, 70_000), (777, 1)])
def test_matrix(size, highest):
    ids = np.random.default_rng(size).integers(0, highest, size, dtype=np.uint32)
    matrix, labels = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes(name=[3, 1]))
    assert labels["name"].tolist() == [3, 1] and matrix.ids().tolist() == ids.tolist()
    for at in range(0, size, 7):
        token = int(ids[at])
        assert matrix.access(at) == token
        assert matrix.count(token, at) == np.count_nonzero(ids[:at] == token)
        assert matrix.select(token, matrix.count(token, at)) == at
    assert matrix.count(highest) == matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.access(size)


@pytest.mark.parametrize("shard", [500_000, 5000])
def test_documents_come_back(spark, sf0001, shard):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(None, "no id"), (-5, None), (-4, ""), (10**12, "word " * 20_000), (10**12, "again")], docs.schema)
    table = docs.unionAll(odd).selectExpr("*", "1 as task", "'x' as data", "2 as id")
    path = new_dir(spark, "test-token-files")
    wavelet.write_token_files(table, tokenizer_path(), path, shard_tokens=shard)
    got = sorted(wavelet.read_documents(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected, total = [], 0
    ids = {}
    for doc, text in table.select("doc_id", "text").collect():
        found = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        ids.setdefault(doc, []).append((len(found), zlib.crc32(found.tobytes())))
        expected += found.tolist()
    order = [r.doc_id for r in got]
    assert order[0] is None and order[1:] == sorted(order[1:])
    for r in got:
        assert r.start == total and (r.n_tokens, r.ids_crc32) in ids[r.doc_id]
        total += r.n_tokens
    assert total == len(expected) and len(got) == table.count()
    tokens = [0, expected[3], 50_000]
    assert dict(wavelet.count_tokens(spark, path, tokens).collect()) == {t: expected.count(t) for t in tokens}


def test_encoder_gives_the_tokenizers_ids():
    """Random mixes of letters, digits, signs and white space, made up for this test."""
    parts = ["a", "re", "é", "β", "三", "😀", "1", "²", "½", "_", ".", "-", "'", "'s", "’", " ", "  ", "\n", "\t", "\x1c", "\xa0", "<|endoftext|>"]
    drawn = np.random.default_rng(4).integers(0, len(parts), (5000, 9))
    texts = ["".join(parts[k] for k in row) for row in drawn.tolist()]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    found = [np.frombuffer(ids, np.uint32).tolist() for ids in Encoder(tokenizer).encode(texts)]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_encoder_learns_a_word_once_whatever_follows_it():
    tokenizer = Encoder(Tokenizer.from_file(tokenizer_path()))
    list(tokenizer.encode([" word word, word. word\" word-word's word"]))
    assert sum("word" in unit for unit in tokenizer._known) == 2


def test_encoder_keeps_ids_in_one_array_and_forgets_rare_words(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED", 40)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = Encoder(tokenizer)
    for k in range(12):
        texts = [f"common words, and number{chr(97 + k + n)} {n}\n" * 2 for n in range(9)] + [""]
        found = [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(texts)]
        assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert encoder._ids.size == sum(len(encoder._encoded([unit])[0]) for unit in encoder._known)
    assert len(encoder._known) < 80


def test_no_documents(spark):
    path = new_dir(spark, "test-no-token-files")
    wavelet.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(), path)
    assert wavelet.read_documents(spark, path).collect() == []
