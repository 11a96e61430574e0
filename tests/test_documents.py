"""Published JSON documents, parsed, against the tables they serialize."""

from __future__ import annotations

import json

import pytest

from mempulse.operators import sql
from mempulse.plans import reporting

from .conftest import scale_dir
from .helpers import assert_same, duck_rows, rows, spark_rows


def _parsed(doc: str, fields: list[str]) -> list[tuple]:
    return rows([tuple(obj[f] for f in fields) for obj in json.loads(doc)])


def _histogram_doc(doc: str) -> list[tuple]:
    out = []
    for key, obj in json.loads(doc).items():
        assert key == obj["kind"]
        cells = tuple((c["kind"], c["col"], c["count"]) for c in obj["histogram_data"])
        out.append((obj["kind"], obj["max"], obj["leftout"], obj["intail"], obj["rightout"], cells))
    return rows(out)


def test_nulls_are_written_not_dropped(spark):
    doc = reporting.conf_rates_json_job(spark, scale_dir("sf0.01")).first()["value"]
    for obj in json.loads(doc):
        assert set(obj) == {"kind", "forgotten", "mempool", "unseen", "confirmed"}


DOCUMENTS = {
    "avg_conf_time": ["kind", "avg", "confirmed"],
    "conf_rates": ["kind", "forgotten", "mempool", "unseen", "confirmed"],
}


def _assert_published(con, found, changed: dict[str, str], as_of: str) -> None:
    """Compare published documents with the statistics SQL over tables that other SQL has changed."""
    for table, name in changed.items():
        con.execute(f"CREATE TABLE new_{table} AS {sql.load(name)}")
    for table in changed:
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM new_{table}")

    def want(name: str) -> list[tuple]:
        return duck_rows(con, sql.load(name).replace("2026-06-11 00:00:00", as_of))

    res = {r["key"]: r["value"] for r in found.collect()}
    assert res["latest"] == as_of
    assert_same(_histogram_doc(res["every_histogram"]), want("every_histogram"))
    assert_same(_parsed(res["avg_conf_time"], DOCUMENTS["avg_conf_time"]), want("avg_conf_time"))
    states = {}
    for kind, *counts in _parsed(res["conf_rates"], DOCUMENTS["conf_rates"]):
        states[kind] = [a + (b or 0) for a, b in zip(states.get(kind, [0] * 4), counts)]
    assert_same([(k, *v) for k, v in states.items()], want("state_counts"))


def test_snapshot_latest_stamp_format(spark):
    from datetime import datetime

    from mempulse.functions.timeparams import ntz_text

    assert ntz_text(datetime(2026, 6, 28)) == "2026-06-28 00:00:00"
    assert ntz_text("2026-06-28 00:00:00.000250") == "2026-06-28 00:00:00.000250"
