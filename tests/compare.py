"""Compare a Spark result with DuckDB expected-result SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "broadcasts",
    "gift_events",
    "raw_log_lines",
    "word_lines",
    "small_files",
    "students",
    "scores",
    "cell_edits",
    "import_lines",
    "family_caps",
]


def folders() -> list[str]:
    """Data folders to run on: sf0.01, plus the odd-rows copy when present."""
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, f))]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple((k, canon(v[k])) for k in sorted(v))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == int(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert df.columns == columns, df.columns
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra={extra}; missing={missing}")
