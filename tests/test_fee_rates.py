"""Fee-rate reports, forks and survival on a few made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from mempulse.operators import quality, waits
from mempulse.schemas import BLOCKS, RELATIONS

AS_OF = datetime(2026, 6, 11)
WAITS = "kind string, firstseen timestamp_ntz, extra boolean, fee long, size int, linked boolean, wait_us long"


def test_survival_counts_those_still_waiting(spark):
    hour = 3_600_000_000
    rows = [("pubkey", AS_OF - timedelta(hours=3), True, 1, 1, linked, wait) for linked, wait in [
        (True, hour // 2), (True, hour), (False, None), (False, None), (True, 0), (True, None)
    ]]
    got = [tuple(r)[1:] for r in waits.wait_survival(spark.createDataFrame(rows, WAITS), AS_OF).orderBy("hour").collect()]
    assert got == [(0, 4, 1, 0.75), (1, 3, 1, 0.75 * (1 - 1 / 3)), (2, 2, 0, 0.75 * (1 - 1 / 3)), (3, 2, 0, 0.75 * (1 - 1 / 3))]


def test_three_blocks_with_one_transaction_are_three_pairs(spark):
    blocks = spark.createDataFrame([(b"\x01", AS_OF, None), (b"\x80", AS_OF - timedelta(seconds=1), None), (b"\xff", None, None)], BLOCKS)
    links = [(b"t", b"\xff"), (b"t", b"\x80"), (b"t", b"\x01"), (b"t", b"\x01"), (b"u", b"\x80"), (b"u", b"\x01"),
             (b"u", b"unknown"), (None, b"\x01"), (None, b"\x80"), (b"v", None), (b"v", b"\x01")]
    found = quality.competing_blocks(spark.createDataFrame(links, RELATIONS), blocks).collect()
    assert {(bytes(r.block_a), bytes(r.block_b), r.shared_txs, r.gap_us) for r in found} == {
        (b"\x01", b"\x80", 2, -1_000_000), (b"\x01", b"\xff", 1, None), (b"\x80", b"\xff", 1, None),
    }
