"""Cohort-day state counts, fee-rate band waits and kind mismatches on a hand-built ledger.

The rows are made up for the test: ids are short byte strings, times sit around one instant and
the fees and sizes put links exactly on band edges, below zero and beside empty sizes.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from mempulse.operators import quality, states, stats
from mempulse.schemas import BLOCKS, FEATURE_CLASSES, RELATIONS, TX_FEATURES, TXS

AS_OF = datetime(2026, 6, 11)
B1 = b"block-1"
B2 = b"block-2"


def _txs(spark, rows):
    # (txid, kind, firstseen, size, extra, fee)
    return spark.createDataFrame(
        [(t, k, s, z, e, 0.0, f, None) for t, k, s, z, e, f in rows], TXS
    )


def _ledger(spark):
    h = timedelta(hours=1)
    txs = _txs(spark, [
        (b"a", "pubkeyhash", AS_OF - 30 * h, 100, True, 100),    # rate 1.0, exactly an edge
        (b"b", "pubkeyhash", AS_OF - 30 * h, 100, True, 99),     # rate 0.99
        (b"c", "pubkeyhash", AS_OF - 30 * h, 0, True, 500),      # no positive size
        (b"d", "pubkeyhash", AS_OF - 30 * h, 10, True, -20),     # negative rate
        (b"e", "multisig", AS_OF - 100 * h, 10, True, 2000),     # rate 200, top band
        (b"f", "multisig", AS_OF - 100 * h, 10, False, 2000),    # fee lookup timed out
        (b"g", "multisig", AS_OF - 100 * h, 10, None, 2000),     # fee lookup unknown
        (b"h", "pubkeyhash", AS_OF - 2 * h, 250, True, 1000),    # unlinked: mempool
        (b"i", None, AS_OF - 120 * h, 250, True, 1000),          # unlinked: forgotten
        (b"j", "pubkeyhash", AS_OF - 9 * 24 * h, 250, True, 1),  # older than the week
        (b"k", "bulletin", AS_OF - 30 * h, 100, True, 500),      # linked to an unknown block
    ])
    blocks = spark.createDataFrame(
        [(B1, AS_OF - 20 * h, None), (B2, AS_OF - 30 * h, None)], BLOCKS
    )
    relations = spark.createDataFrame(
        [(b"a", B1), (b"a", B1), (b"b", B1), (b"c", B1), (b"d", B2), (b"e", B1), (b"f", B1),
         (b"g", B1), (b"j", B1), (b"k", b"nowhere")],
        RELATIONS,
    )
    return txs, relations, blocks


def test_fee_rate_bands_by_brute_force(spark):
    txs, relations, blocks = _ledger(spark)
    st = states.wait_states(txs, relations, blocks, AS_OF, keep=("size",))
    got = {
        (r.kind, r.band_floor, r.band_ceil): (r.links, round(r.avg_wait, 6), r.avg_rate)
        for r in stats.fee_rate_waits(st).collect()
    }
    ten_hours = 10 * 3600.0
    want = {
        ("pubkeyhash", 1.0, 2.0): (2, ten_hours, 1.0),      # both links of a
        ("pubkeyhash", 0.0, 1.0): (1, ten_hours, 0.99),
        ("pubkeyhash", None, None): (2, ten_hours / 2, -2.0),  # c (size 0) and d (negative)
        ("multisig", 100.0, None): (1, 80 * 3600.0, 200.0),
    }
    # c and d share the NULL band; c waits 10 h and d 0 h, and only d has a rate (-2).
    assert got == want


def test_cohort_days(spark):
    txs, relations, blocks = _ledger(spark)
    st = states.wait_states(txs, relations, blocks, AS_OF, keep=("firstseen",))
    got = {(str(r.day), r.kind): (r.forgotten, r.mempool, r.unseen, r.confirmed)
           for r in stats.conf_rates_by_day(st).collect()}
    assert got == {
        ("2026-06-09", "pubkeyhash"): (0, 0, 1, 4),   # a twice, b, c confirmed; d unseen
        ("2026-06-06", "multisig"): (0, 0, 0, 3),
        ("2026-06-10", "pubkeyhash"): (0, 1, 0, 0),
        ("2026-06-06", None): (1, 0, 0, 0),
    }


def test_kind_mismatch(spark):
    txs, _, _ = _ledger(spark)
    zero = {c: 0 for c in FEATURE_CLASSES}
    feats = spark.createDataFrame(
        [
            (b"a", *{**zero, "pubkeyhash": 2}.values()),
            (b"b", *{**zero, "nulldata": 1, "pubkeyhash": 1}.values()),
            (b"e", *{**zero, "multisig": 1}.values()),
            (b"f", *{**zero, "nonstandard": 1, "multisig": 3}.values()),
            (b"i", *{**zero, "scripthash": None}.values()),
        ],
        TX_FEATURES,
    )
    got = sorted((r.txid, r.kind, r.implied_kind)
                 for r in quality.kind_mismatch(txs, feats).collect())
    assert got == [
        (b"b", "pubkeyhash", "nulldata"),
        (b"f", "multisig", "nonstandard"),
        (b"g", "multisig", "pubkeyhash"),     # no counts row
        (b"i", None, "pubkeyhash"),           # NULL stored kind
        (b"k", "bulletin", "pubkeyhash"),
    ]


def test_hot_link_copies_count_in_full(spark):
    # One made-up transaction relinked 20,000 times to one block next to a few ordinary links.
    txs, relations, blocks = _ledger(spark)
    hot = spark.createDataFrame([(b"a", B1)] * 20_000 + [(b"e", B2)] * 3, RELATIONS)
    st = states.wait_states(txs, relations.unionByName(hot), blocks, AS_OF)
    totals = {r.kind: r for r in stats.kind_totals(st).collect()}
    ph = totals["pubkeyhash"]
    # a: 2 + 20,000 confirmed links of 10 h; b, c: one each of 10 h; d: one unseen of 0 h.
    assert (ph.n_included, ph.confirmed, ph.unseen, ph.mempool) == (20_005, 20_004, 1, 1)
    assert ph.sum_us == 20_004 * 10 * 3600 * 1_000_000
    ms = totals["multisig"]
    # e, f, g link to B1 (80 h); e's three copies to B2 wait 70 h.
    assert (ms.n_included, ms.confirmed) == (6, 6)
    assert ms.sum_us == (3 * 80 + 3 * 70) * 3600 * 1_000_000
    assert ms.avg_fee == 2000.0  # only e's four links have a known fee
    hist = stats.conf_time_histogram(st, stats.kind_totals(st))
    assert sum(r["count"] for r in hist.where("kind = 'pubkeyhash'").collect()) == 20_004


def test_distinct_links_append_once(spark):
    from mempulse.operators.ingest import new_relations

    # Made-up valid sightings: two of (a, B1) under different seqs, one of (b, B1), one pool.
    valid = spark.createDataFrame(
        [(1, b"a", B1), (2, b"a", B1), (2, b"a", B1), (3, b"b", B1), (4, b"c", None)],
        "seq long, txid binary, block_hash binary",
    )
    stored = spark.createDataFrame([(b"b", B1)], RELATIONS)
    every = sorted(tuple(r) for r in new_relations(valid).collect())
    assert every == [(b"a", B1), (b"a", B1), (b"b", B1)]
    once = sorted(tuple(r) for r in new_relations(valid, stored, distinct=True).collect())
    assert once == [(b"a", B1)]


def test_block_gaps_cross_days_and_ties(spark):
    # Made-up announcements: two competing blocks at one instant, a gap across midnight, and a
    # block without a time.
    t0 = datetime(2026, 6, 9, 23, 50)
    rows = [
        (b"b1", t0, None),
        (b"b2", t0 + timedelta(minutes=15), None),                   # next day, 15 min later
        (b"b3", t0 + timedelta(minutes=15), None),                   # competing, same instant
        (b"b4", t0 + timedelta(minutes=15, seconds=90), None),
        (b"b5", None, None),
    ]
    got = {r.hash: r.gap_us for r in states.block_gaps(spark.createDataFrame(rows, BLOCKS)).collect()}
    assert got == {b"b1": None, b"b2": 15 * 60_000_000, b"b3": 0, b"b4": 90_000_000, b"b5": None}


def test_fee_rate_by_day_weights_copies(spark):
    txs, relations, blocks = _ledger(spark)
    st = states.wait_states(txs, relations, blocks, AS_OF, keep=("firstseen", "size"))
    got = {(str(r.day), r.kind): (r.links, round(r.avg_rate, 9), round(r.avg_wait, 6))
           for r in stats.fee_rate_by_day(st).collect()}
    # a (twice, rate 1.0), b (0.99) and d (-2.0, wait 0) on 06-09; c has no size; e on 06-06.
    assert got == {
        ("2026-06-09", "pubkeyhash"): (4, round((1.0 + 1.0 + 0.99 - 2.0) / 4, 9), 27000.0),
        ("2026-06-06", "multisig"): (1, 200.0, 288000.0),
    }


def test_backlog_marks_caps_and_exclusions(spark):
    # Made-up transactions around the marks of the week before AS_OF (2026-06-04 to 06-11).
    def d(*a):
        return datetime(2026, *a)

    txs = _txs(spark, [
        (b"on-mark", "multisig", d(6, 10, 10), 1, False, 0),            # block at 12:30
        (b"early", "pubkeyhash", d(6, 3, 23, 30), 1, False, 0),         # unlinked, capped at 72 h
        (b"last", "pubkeyhash", d(6, 10, 23, 59, 59), 1, False, 0),     # waits at the last mark
        (b"unknown", "scripthash", d(6, 9), 1, False, 0),               # linked to no known block
        (b"negative", "scripthash", d(6, 9, 5), 1, False, 0),           # block before sighting
        (b"same", "scripthash", d(6, 9, 6), 1, False, 0),               # block at the same instant
    ])
    blocks = spark.createDataFrame(
        [(b"B1", d(6, 10, 12, 30), None), (b"B2", d(6, 9, 4), None), (b"B3", d(6, 9, 6), None)],
        BLOCKS,
    )
    relations = spark.createDataFrame(
        [(b"on-mark", b"B1"), (b"on-mark", b"B1"), (b"unknown", b"nowhere"),
         (b"negative", b"B2"), (b"same", b"B3")],
        RELATIONS,
    )
    rows = states.backlog_by_hour(txs, relations, blocks, AS_OF).collect()
    waiting = {}
    for r in rows:
        waiting.setdefault(r.kind, {})[r.hour] = r.waiting
    assert set(waiting) == {"multisig", "pubkeyhash"}
    assert all(len(marks) == 169 for marks in waiting.values())
    start = d(6, 4)
    want_ms = {d(6, 10, 10), d(6, 10, 11), d(6, 10, 12)}
    want_pk = {start + timedelta(hours=k) for k in range(72)} | {AS_OF}
    assert {h for h, n in waiting["multisig"].items() if n} == want_ms
    assert {h for h, n in waiting["pubkeyhash"].items() if n} == want_pk
    assert max(waiting["multisig"].values()) == 1 and max(waiting["pubkeyhash"].values()) == 1


def test_block_contents_counts_distinct_transactions(spark):
    # The made-up ledger above plus B3, a block nobody links to, and a link to an unstored txid.
    txs, relations, blocks = _ledger(spark)
    blocks = blocks.unionByName(spark.createDataFrame([(b"B3", AS_OF, None)], BLOCKS))
    relations = relations.unionByName(spark.createDataFrame([(b"ghost", B1)], RELATIONS))
    got = {r.hash: (r.txs, r.links, r.bytes, r.fees,
                    None if r.avg_wait is None else round(r.avg_wait, 6))
           for r in stats.block_contents(txs, relations, blocks).collect()}
    # B1: a (twice), b, c, e, f, g, j and ghost; j is stored, ghost is not.
    waits_b1 = [10, 10, 10, 80, 80, 80, 9 * 24 - 20]
    assert got[B1] == (7, 9, 100 + 100 + 0 + 10 + 10 + 10 + 250, 100 + 99 + 500 + 2000 + 1,
                       round(sum(waits_b1) * 3600 / 7, 6))
    assert got[B2] == (1, 1, 10, -20, 0.0)
    assert got[b"B3"] == (0, 0, None, None, None)
