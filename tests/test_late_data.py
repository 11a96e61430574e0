"""Feeds that land out of order, and malformed input. All rows here are made up for the tests."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mempulse.functions.scalars import script_class, tx_id
from mempulse.plans.ingest import ledger_store, read_feeds
from mempulse.schemas import LIVE_MESSAGES, MEMPOOL_POLLS
from mempulse.sources.feeds import fee_to_satoshi, flatten_mempool, parse_live_feed
from .helpers import spark_rows

T0 = datetime(2026, 6, 12, 10)


def _display(raw: bytes, spark) -> str:
    return spark.range(1).select(tx_id(F.lit(raw)).alias("i")).first()[0][::-1].hex()


def _land(rows, landing: str, name: str) -> None:
    folder = tempfile.mkdtemp(prefix="run-")
    rows.coalesce(1).write.mode("append").parquet(folder)
    part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    shutil.copy(f"{folder}/{part}", f"{landing}/{name}.parquet")


def test_snapshot_members_are_decoded_one_by_one(spark):
    bodies = ['{"aa":5,"bb":{"fee":0.2}}', '{"aa":{"fee":1}} more', "{'aa':{'fee':1}}", '{"aa":{"fee":NaN}}', '{"aa":{"fee":-Infinity}}', '{"aa":', None, "[]", "{}"]
    polls = spark.createDataFrame([(T0, b) for b in bodies], MEMPOOL_POLLS)
    got = sorted(r[1:3] for r in spark_rows(flatten_mempool(polls)))
    assert got == [("aa", None), ("bb", 0.2)]


def test_fees_beyond_64_bits_are_unknown(spark):
    polls = spark.createDataFrame([(T0, '{"aa":{"fee":1e300},"bb":{"fee":2e-8}}')], MEMPOOL_POLLS)
    assert sorted(r[1:] for r in spark_rows(fee_to_satoshi(flatten_mempool(polls)))) == [("aa", None), ("bb", 2)]


def test_live_lines_are_read_strictly(spark):
    lines = {
        '{"size":"23434","time":"2026-06-12T10:00:00.250Z"}': (23434.0, "2026-06-12T10:00:00.250000"),
        '{"size":1.5,"time":"12:30"}': (1.5, None),
        '{"size":"12d"}': (None, None),
        '{"size":"NaN"}': (None, None),
        '{"size":NaN}': None,
        '{"size":Infinity}': None,
        '{"size":"Infinity"}': (None, None),
        '{"size":1} x': None,
        "{'size':1}": None,
        '{"size":1},{"size":2}': None,
    }
    frame = spark.createDataFrame([(T0, line) for line in lines], LIVE_MESSAGES)
    got = [r[5:7] for r in spark_rows(parse_live_feed(frame))]
    assert got == [want for want in lines.values() if want is not None]


@pytest.mark.parametrize("keys, kind", [(16, "multisig"), (17, "nonstandard"), (10_000, "nonstandard")])
def test_long_key_lists(spark, keys, kind):
    script = b"\x51" + (b"\x21" + b"\x02" * 33) * keys + bytes([0x50 + min(keys, 16), 0xAE])
    assert spark.createDataFrame([(script,)], "s binary").select(script_class("s")).first()[0] == kind
