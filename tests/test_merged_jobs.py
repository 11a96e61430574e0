"""Past states and forecasts over the merged ledger, against the plain reports and outcomes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from mempulse.functions.timeparams import ntz
from mempulse.operators import forecast, states, stats
from mempulse.operators.history import state_history
from mempulse.plans import merged
from mempulse.schemas import BLOCKS, RELATIONS

from .conftest import scale_dir
from .helpers import assert_same, rows, spark_rows

NOON = datetime(2026, 6, 20, 12)


def state_at(txs, relations, blocks, as_of):
    """The current reports over a ledger cut back to what was known at ``as_of``."""
    txs, later = txs.where(F.col("firstseen") < ntz(as_of)), blocks.where(F.col("firstseen") >= ntz(as_of))
    relations = relations.join(later, relations["block"] == later["hash"], "left_anti")
    blocks = blocks.where(F.col("firstseen") < ntz(as_of))
    totals = stats.kind_totals(states.wait_states(txs, relations, blocks, as_of))
    counts = {r.kind: r for r in stats.state_counts(totals).collect()}
    waits = {r.kind: r.avg for r in stats.avg_conf_time(totals).collect()}
    return [(as_of, k, r.forgotten, r.mempool, r.unseen, r.confirmed, waits.get(k)) for k, r in counts.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_reports_over_the_ledger_of_that_time(spark, scale):
    lg = merged.merged_ledger(spark, scale_dir(scale))
    txs, relations = lg.txs.dropDuplicates(["txid"]).cache(), lg.relations.cache()
    blocks = lg.blocks.dropDuplicates(["hash"]).cache()
    times = [datetime(2026, 6, 8), datetime(2026, 6, 14), NOON, datetime(2026, 6, 28)]
    got = state_history(txs, relations, blocks, times)
    assert got.columns == ["as_of", "kind", "forgotten", "mempool", "unseen", "confirmed", "avg_wait"]
    assert_same(spark_rows(got), rows(r for t in times for r in state_at(txs, relations, blocks, t)))


def test_a_transaction_waits_until_its_block_is_seen(spark):
    day = timedelta(days=1)
    txs = spark.createDataFrame([(b"a", None, NOON), (b"b", "pubkey", NOON)], "txid binary, kind string, firstseen timestamp_ntz")
    blocks = spark.createDataFrame([(b"x", NOON + day, None), (b"y", None, None)], BLOCKS)
    links = spark.createDataFrame([(b"a", b"x"), (b"a", b"x"), (b"b", b"y"), (None, None)], RELATIONS)
    times = [NOON, NOON + day, NOON + 2 * day, NOON + 7 * day]
    got = [tuple(r) for r in state_history(txs, links, blocks, times).collect()]
    assert sorted(got) == [(NOON + day, None, 0, 1, 0, 0, None), (NOON + 2 * day, None, 0, 0, 0, 2, 86400.0)]


def test_outcomes_are_open_until_their_time_is_up(spark):
    minute = timedelta(minutes=1)
    txs = spark.createDataFrame([(b"a", NOON), (b"b", NOON), (b"c", NOON + minute)], "txid binary, firstseen timestamp_ntz")
    blocks = spark.createDataFrame([(b"x", NOON + 60 * minute, None), (b"y", NOON + 61 * minute, None)], BLOCKS)
    links = spark.createDataFrame([(b"a", b"x"), (b"a", b"y"), (b"b", b"y"), (b"c", b"x")], RELATIONS)
    found = forecast.mined_in_time(txs, links, blocks, NOON + 60 * minute).collect()
    assert {bytes(r.txid): r.in_time for r in found} == {b"a": True, b"b": False, b"c": None}


@pytest.mark.parametrize("outcome", [True, False])
def test_one_outcome_alone_can_be_learned(spark, outcome):
    rows = [(b"a", "pubkey", 9, 200, 1.0, outcome), (b"b", None, None, None, None, outcome), (b"c", None, 5, 10, 0.0, None)]
    txs = spark.createDataFrame(rows, "txid binary, kind string, fee long, size int, priority double, in_time boolean")
    assert [r.p for r in forecast.forecast(forecast.fit_forecast(txs), txs).collect()] == [float(outcome)] * 3


def test_forecasts_beat_the_share_of_successes(spark):
    found = merged.predict_confirmation_job(spark, scale_dir("sf0.1")).toPandas()
    assert found["txid"].is_unique and found["p"].between(0, 1).all()
    known = found.dropna(subset="in_time")
    outcome = known["in_time"].astype(float)
    assert ((known["p"] - outcome) ** 2).mean() <= 0.95 * outcome.var(ddof=0)
