"""Comparison helpers for Spark results against DuckDB or brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "txs", "tx_features", "txouts", "blocks", "relations",
    "tx_sightings", "block_sightings", "mempool_polls", "live_messages",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return "0x" + bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows(seq) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in seq]


def key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def spark_rows(df) -> list[tuple]:
    return rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows(con.execute(sql).fetchall())


def assert_same(got: list[tuple], want: list[tuple], ordered: bool = False):
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: {a} != {b}"
