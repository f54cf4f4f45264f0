"""Infilling texts against a version that takes one text at a time."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from brightwell.llm.fill_in_middle import fill_in_middle, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: white space at odd places, markers, wide characters, a very long text.
TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "one",
    "  two words ",
    "a b c d e f g h",
    "no\x00nul \x00 here\x00",
    "ünï cödé 漢字 🙂🙂 \u00a0 x\u2003y",
    "holds <M> a marker",
    "almost <P a marker< P> <",
    "line\r\nline\x0b\x0cline",
    "word " * 50_000,
]


def expected(doc_id, text, seed=42):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    units = UNITS.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", text, None, None
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if h4 % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_every_text_as_one_at_a_time(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", 1) for i in range(20 * len(TEXTS))]
    rows += [(None, "null id here", "x", 1), (3, TEXTS[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    moved = fill_in_middle(docs).withColumn("text", restored(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in moved.collect()), key=str)
    want = sorted(((i, *expected(i, t), t or "") for i, t, *_ in rows), key=str)
    assert got == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ids_may_be_text(spark):
    docs = spark.createDataFrame([("a", "one two three")], "name string, body string")
    assert fill_in_middle(docs, "name", "body", share=100).select("name", "n").collect() == [("a", 3)]
