"""Physical plans stay JVM-side and prune at the scan; states honour every strict bound."""

from __future__ import annotations

import contextlib
import inspect
import io
import tempfile
from datetime import datetime, timedelta

import pytest

from mempulse.operators import ingest as ops
from mempulse.operators import states, stats
from mempulse.plans import catalog, ingest, reporting
from mempulse.schemas import BLOCKS, LEDGER, RELATIONS, TXS

from .conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _jobs():
    for module in (reporting, ingest, catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_evaluation_in_plans(spark, name, job):
    plan = _plan(job(spark, scale_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_statistics_prune_and_push_down(spark):
    plan = _plan(reporting.avg_conf_time_job(spark, scale_dir("sf0.001")))
    txs_scans = [block for block in plan.split("\n\n") if "txs.parquet" in block]
    assert txs_scans
    for scan in txs_scans:
        assert "GreaterThan(firstseen" in scan
        read = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
        assert "raw" not in read and "priority" not in read


def test_reports_open_the_days_of_their_week_only(spark):
    root = scale_dir("sf0.01")
    store = ingest.ledger_store(spark, tempfile.mkdtemp(prefix="run-"), root)
    assert ingest.lay_out_by_day(store) and not ingest.lay_out_by_day(store)
    ingest.ingest(store, ingest.read_feeds(spark, root), "landed")
    as_of = datetime(2026, 6, 25)
    report = reporting.Report(ingest.stored_ledger(store), as_of)
    scans = [block for block in _plan(report.avg_conf_time()).split("\n\n") if "/txs/commit=" in block]
    assert scans and all("(_day" in line for s in scans for line in s.splitlines() if "PartitionFilters" in line)
    recent = store.read("txs", TXS, since=as_of - states.WEEK)
    assert 0 < recent.count() < store.read("txs", TXS).count()
    whole = reporting.Report(reporting.Ledger(**{t: store.read(t, s) for t, s in LEDGER.items()}), as_of)
    assert sorted(report.avg_conf_time().collect()) == sorted(whole.avg_conf_time().collect())
    assert store.read("txs", TXS).columns == TXS.fieldNames()


def test_winners_are_chosen_without_their_payload(spark):
    feeds = ingest.read_feeds(spark, scale_dir("sf0.001"))
    known = feeds.block_sightings.select("hash")
    judged = ops.judge_sightings(feeds.tx_sightings, known).select(*ops.JUDGED)
    plan = _plan(ops.first_sightings(ops.valid_sightings(judged)))
    moved = [block for block in plan.split("\n\n") if "Exchange" in block.split("\n")[0] or "Aggregate" in block.split("\n")[0]]
    assert moved and not any(name in block for block in moved for name in ("raw#", "outputs#"))


AS_OF = datetime(2026, 6, 11)
US = timedelta(microseconds=1)


def test_states_on_and_around_every_bound(spark):
    # Made-up rows placed exactly on, just inside and just outside each strict bound.
    week, horizon = timedelta(days=7), timedelta(hours=72)
    block_time = AS_OF - timedelta(hours=1)
    txs = spark.createDataFrame([
        (b"week-edge", "pubkeyhash", AS_OF - week, 1, False, 0.0, 0, None),
        (b"week-in", "pubkeyhash", AS_OF - week + US, 1, False, 0.0, 0, None),
        (b"horizon-edge", "pubkeyhash", AS_OF - horizon, 1, False, 0.0, 0, None),
        (b"horizon-in", "pubkeyhash", AS_OF - horizon + US, 1, False, 0.0, 0, None),
        (b"wait-5us", "multisig", block_time - 5 * US, 1, False, 0.0, 0, None),
        (b"wait-4us", "multisig", block_time - 4 * US, 1, False, 0.0, 0, None),
        (b"wait-6us", "multisig", block_time - 6 * US, 1, False, 0.0, 0, None),
        (b"wait-neg", "multisig", block_time + timedelta(minutes=3), 1, False, 0.0, 0, None),
        (b"future", "scripthash", AS_OF + timedelta(hours=2), 1, False, 0.0, 0, None),
    ], TXS)
    blocks = spark.createDataFrame([(b"B", block_time, None)], BLOCKS)
    relations = spark.createDataFrame(
        [(t, b"B") for t in (b"wait-5us", b"wait-4us", b"wait-6us", b"wait-neg")], RELATIONS
    )
    st = states.wait_states(txs, relations, blocks, AS_OF)
    counts = {r.kind: tuple(r[s] for s in stats.STATE_NAMES)
              for r in stats.state_counts(stats.kind_totals(st)).collect()}
    # (forgotten, mempool, unseen, confirmed)
    assert counts == {
        "pubkeyhash": (1, 1, 0, 0),      # week-in forgotten, horizon-in waiting; edges in neither
        "multisig": (0, 0, 2, 1),        # 4 us and negative unseen, 6 us confirmed, 5 us neither
        "scripthash": (0, 1, 0, 0),      # windows have no upper bound
    }
    assert {r.txid for r in states.mempool(txs, relations, AS_OF).collect()} == {
        b"horizon-in", b"future"}
    assert {r.txid for r in states.forgotten(txs, relations, AS_OF).collect()} == {b"week-in"}


def test_summary_properties(spark):
    report = reporting.Report(reporting.read_ledger(spark, scale_dir("sf0.01")))
    totals = {r.kind: r for r in report.state_counts().collect()}
    hist = {}
    for r in report.conf_time_histogram().collect():
        hist[r.kind] = hist.get(r.kind, 0) + r["count"]
    for r in report.conf_time_stats().collect():
        t = totals.get(r.kind)
        assert r.intail == 0
        assert r.rightout == (t.mempool + t.forgotten if t else 0)
        assert r.leftout == (t.unseen if t else 0)
        assert hist.get(r.kind, 0) == (t.confirmed if t else 0)
