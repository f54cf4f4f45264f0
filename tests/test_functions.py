"""Column functions and raw-log parsing on small hand-made rows."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import folders
from pyspark.sql import functions as F

from brightwell.functions import pair_text, split_fields, utf16_length
from brightwell.plans import gifts
from tests.compare import folders


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "text,delimiter,want",
    [
        ("", " ", [""]),
        (" ", " ", []),
        (" a", " ", ["", "a"]),
        ("a  b ", " ", ["a", "", "b"]),
        ("\t", "\t", []),
        ("\ta", "\t", ["", "a"]),
        ("a\t\tb\t", "\t", ["a", "", "b"]),
        ("a\tb\r", "\t", ["a", "b\r"]),
        ("x.y", ".", ["x", "y"]),
        (None, " ", None),
    ],
)
def test_split_like_java(spark, text, delimiter, want):
    assert _one(spark, lambda c: split_fields(c, delimiter), text) == want


@pytest.mark.parametrize("text,want", [("a\U0001F600", 3), ("", 0), ("héllo", 5), ("漢字", 2), ("\U00010348\U00010348", 4)])
def test_utf16_length(spark, text, want):
    assert _one(spark, utf16_length, text) == want


def test_pair_text_null(spark):
    df = spark.createDataFrame([(None, 3)], "k string, v int")
    assert df.select(pair_text(F.col("k"), F.col("v"))).collect()[0][0] == "(null,3)"


# Made-up raw log lines for the test, including broken ones.
RAW_LINES = [
    '{"uid":"1","vid":"2","area":"US","type":"video_info","watch_num":5}',
    '  {"uid":"1","vid":"3","gold":"10","timestamp":1,"type":"gift_record"}\r',
    '{"uid":"1","vid":"3","gold":7,"type":"gift_record"}',
    '{"uid":"1","vid":"3","Gold":"10","type":"gift_record"}',
    '{"uid":"1","vid":"3","gold":"1.5","type":"gift_record"}',
    '{"uid":"1","vid":null,"type":"video_info"}',
    '{"uid":"1","vid":"3","type":"other"}',
    '{"uid":"1","vid":"3","type":"video_info"',
    "ERROR upstream timeout",
    "",
    '{"uid":"1","vid":"4","type":"video_info","extra":{"k":[1,2]},"area":"a\\"b"}',
    '{"uid":"1"} trailing',
    "{'uid':'1','vid':'2','type':'video_info'}",
    '{"uid":"1","vid":"2","type":"video_info"}}',
    '{"uid":"1","vid":"2","type":"video_info"} {"uid":"3"}',
]
RAW_KINDS = ["video_info", "gift_record", "gift_record", "rejected", "rejected", "rejected", "rejected", "rejected", "rejected", "rejected", "video_info", "rejected", "rejected", "rejected", "rejected"]


def _python_fields(line: str):
    text = line.strip(" \t\r")
    if not text.startswith("{"):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v)

    return tuple(as_text(obj.get(k)) for k in ("uid", "vid", "area", "gold", "type"))


@pytest.mark.parametrize("folder", folders())
def test_raw_log_fields_match_python_json(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [r[0] for r in duckdb.connect().execute(f"SELECT value FROM read_parquet('{root}/raw_log_lines.parquet')").fetchall()]
    want = Counter(f for f in map(_python_fields, lines) if f is not None)
    got = Counter(tuple(r) for r in gifts.raw_log_fields(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_raw_log_ingest_kinds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [r[0] for r in duckdb.connect().execute(f"SELECT value FROM read_parquet('{root}/raw_log_lines.parquet')").fetchall()]

    def kind(line):
        f = _python_fields(line)
        if f is None or f[0] is None or f[1] is None:
            return "rejected"
        if f[4] == "video_info":
            return "video_info"
        gold = f[3]
        if f[4] == "gift_record" and gold is not None and gold.lstrip("+-").isascii() and gold.lstrip("+-").isdigit():
            if gold[0] in "+-" and not gold[1:].isdigit():
                return "rejected"
            if -(2**31) <= int(gold) < 2**31:
                return "gift_record"
        return "rejected"

    want = Counter((line, kind(line)) for line in lines)
    got = Counter(tuple(r) for r in gifts.raw_log_ingest(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_routed_raw_records(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = [r[0] for r in duckdb.connect().execute(f"SELECT value FROM read_parquet('{root}/raw_log_lines.parquet')").fetchall()]
    kinds = Counter(r.kind for r in gifts.raw_log_ingest(spark, root).collect())
    videos = gifts.raw_log_video_records(spark, root)
    gift_rows = gifts.raw_log_gift_records(spark, root)
    assert videos.count() == kinds["video_info"] and gift_rows.count() == kinds["gift_record"]
    assert videos.columns == ["uid", "vid", "area", "status", "start_time", "end_time", "watch_num", "share_num", "type"]
    assert gift_rows.columns == ["uid", "vid", "good_id", "gold", "timestamp", "type"]
    assert dict(videos.dtypes)["watch_num"] == "bigint" and dict(gift_rows.dtypes)["timestamp"] == "bigint"
    assert len(lines) == sum(kinds.values())


def _java_split(text: str, delimiter: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _strict_int32(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


_texts = st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "\r", "é", "\U0001F600", "+", "-", "0", "7", "9"]), max_size=12), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_texts)
def test_scalar_functions_match_plain_python(spark, texts):
    from brightwell.functions import int32_or_null

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        "v",
        split_fields(F.col("v"), " ").alias("sp"),
        split_fields(F.col("v"), "\t").alias("tab"),
        utf16_length(F.col("v")).alias("n"),
        int32_or_null(F.col("v")).alias("i"),
    ).collect()
    for r in rows:
        assert r.sp == _java_split(r.v, " ")
        assert r.tab == _java_split(r.v, "\t")
        assert r.n == len(r.v.encode("utf-16-le")) // 2
        assert r.i == _strict_int32(r.v)
