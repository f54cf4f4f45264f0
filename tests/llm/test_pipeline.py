"""Duplicate filters of the pipeline on rows that share an id or have none."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_stays_of_each_group(spark):
    # Made up for the test: a file loaded twice, and rows without an id.
    texts = [
        (7, "a file loaded twice"),
        (7, "a file loaded twice"),
        (3, "the same words here"),
        (3, "The same words here"),
        (None, "no id but a copy"),
        (None, "no id but a copy"),
        (None, "a file loaded twice"),
        (None, "quite another text without any id"),
    ]
    rows = [(i, text, k) for k, (i, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {corpus_pipeline.ROW} long")
    exact = corpus_pipeline.distinct_texts(spark, docs, "")
    assert sorted(r[corpus_pipeline.ROW] for r in exact.collect()) == [0, 2, 3, 4, 7]
    near = corpus_pipeline.distinct_contents(spark, docs, "")
    assert near.columns == ["doc_id", "text"]
    assert sorted(map(tuple, near.collect()), key=str) == sorted((texts[k] for k in (0, 2, 4, 7)), key=str)
