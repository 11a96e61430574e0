"""The commit-marker table store and the batch ingest built on it: all or nothing, idempotent."""

from __future__ import annotations

import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from mempulse.operators import sql
from mempulse.plans.ingest import ingest, ledger_store, read_feeds
from mempulse.schemas import LEDGER, QUARANTINE

from .conftest import scale_dir
from .helpers import  spark_rows


def _tables(store):
    out = {t: sorted(spark_rows(store.read(t, s))) for t, s in LEDGER.items()}
    out["quarantine"] = sorted(spark_rows(store.read("quarantine", QUARANTINE)))
    return out


def test_rerun_changes_nothing(spark):
    root = scale_dir("sf0.001")
    store = ledger_store(spark, tempfile.mkdtemp(prefix="run-"), root)
    assert ingest(store, read_feeds(spark, root), "landed")
    first = _tables(store)
    assert not ingest(store, read_feeds(spark, root), "landed")
    assert _tables(store) == first


def test_failed_attempt_is_invisible_and_recovery_matches_one_run(spark):
    root = scale_dir("sf0.001")
    broken = ledger_store(spark, tempfile.mkdtemp(prefix="run-"), root)
    before = _tables(broken)
    boom = spark.range(1).select(F.raise_error(F.lit("disk lost")).alias("x"))
    with pytest.raises(Exception):
        broken.commit("landed", {"txs": broken.read("txs", LEDGER["txs"]).limit(0), "oops": boom})
    assert _tables(broken) == before
    assert ingest(broken, read_feeds(spark, root), "landed")
    clean = ledger_store(spark, tempfile.mkdtemp(prefix="run-"), root)
    ingest(clean, read_feeds(spark, root), "landed")
    assert _tables(broken) == _tables(clean)


def test_base_files_are_never_written(spark):
    root = scale_dir("sf0.001")
    stamp = {t: os.stat(os.path.join(root, f"{t}.parquet")).st_mtime for t in LEDGER}
    store = ledger_store(spark, tempfile.mkdtemp(prefix="run-"), root)
    ingest(store, read_feeds(spark, root), "landed")
    assert {t: os.stat(os.path.join(root, f"{t}.parquet")).st_mtime for t in LEDGER} == stamp
    assert all(not p.startswith(store.root) for p in store.base["txs"])
