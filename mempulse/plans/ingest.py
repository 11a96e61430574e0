"""Batch ingest: merge landed feeds into a stored ledger, and the jobs built on its steps.

:func:`ingest` runs the whole merge once and appends the new rows of ``blocks``, ``txs``,
``tx_features``, ``txouts``, ``relations`` and the quarantine as one commit of a
:class:`~mempulse.sources.store.TableStore`, so all tables change together or not at all and a
rerun with the same commit id changes nothing.

The ``*_job(spark, root)`` functions read the sample tables under ``root`` and return one step's
result; the merging ones write into a fresh store under the session's shared folder, starting
from the tables under ``root`` and never writing there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.operators import ingest as ops
from mempulse.schemas import LEDGER, QUARANTINE
from mempulse.session import fresh_dir
from mempulse.sources.feeds import (
    fee_to_satoshi,
    flatten_mempool,
    parse_live_feed,
    read_tx_feed,
    route_live_events,
)
from mempulse.sources.store import TableStore
from mempulse.sources.tables import Ledger, read_feed, read_ledger, table_path


@dataclass(frozen=True)
class Feeds:
    """The three landed feeds an ingest reads."""

    tx_sightings: DataFrame
    block_sightings: DataFrame
    mempool_polls: DataFrame


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    return Feeds(
        read_feed(spark, root, "tx_sightings"),
        read_feed(spark, root, "block_sightings"),
        read_feed(spark, root, "mempool_polls"),
    )


def ledger_store(spark: SparkSession, root: str, ledger_root: str) -> TableStore:
    """A store under ``root`` whose tables start from the ledger files under ``ledger_root``.

    Transactions are laid out by the day they were first seen.
    """
    base = {t: [table_path(ledger_root, t)] for t in LEDGER}
    return TableStore(spark, root, base, by_day={"txs": "firstseen"})


def lay_out_by_day(store: TableStore) -> bool:
    """Rewrite the transactions a store started from by day; False if that was done before."""
    version = store.version(["txs"])
    return store.commit("txs-by-day", {"txs": store.read("txs", LEDGER["txs"])}, ["txs"], version)


def stored_ledger(store: TableStore) -> Ledger:
    def opener(name: str):
        return lambda: store.read(name, LEDGER[name])

    ledger = Ledger(**{name: opener(name) for name in LEDGER})
    return ledger.with_recent_txs(lambda since: store.read("txs", LEDGER["txs"], since=since))


def ingest(store: TableStore, feeds: Feeds, commit_id: str) -> bool:
    """Merge ``feeds`` into the ledger held by ``store`` as commit ``commit_id``.

    New blocks come from announcements; sightings are validated against stored and announced
    blocks; violating ones go to ``quarantine`` and nowhere else; the first valid sighting of a
    new txid fixes its ``txs`` row; features, outputs and links are inserted if absent. Returns
    False when the commit already exists.
    """
    if store.is_committed(commit_id):
        return False
    ledger = stored_ledger(store)
    known = ops.known_blocks(ledger.blocks, feeds.block_sightings)
    judged = ops.judge_sightings(feeds.tx_sightings, known)
    verdicts = judged.select(*ops.JUDGED).persist(StorageLevel.MEMORY_AND_DISK)
    valid = ops.valid_sightings(verdicts)
    first = ops.first_sightings(valid).persist(StorageLevel.MEMORY_AND_DISK)
    winners = ops.with_payload(first, feeds.tx_sightings)
    entries = flatten_mempool(feeds.mempool_polls)
    try:
        return store.commit(commit_id, {
            "blocks": ops.new_blocks(feeds.block_sightings, ledger.blocks),
            "txs": ops.new_txs(winners, ledger.txs, entries),
            "tx_features": ops.new_tx_features(winners, ledger.tx_features),
            "txouts": ops.new_txouts(winners, ledger.txouts),
            "relations": ops.new_relations(valid),
            "quarantine": ops.quarantine_rows(judged),
        })
    finally:
        first.unpersist()
        verdicts.unpersist()


# --------------------------------------------------------------------------- jobs


def _fresh_store(spark: SparkSession, root: str) -> TableStore:
    return ledger_store(spark, fresh_dir(spark, "ledger"), root)


def ingest_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed feeds into the ledger; returns the merged ``txs``."""
    store = _fresh_store(spark, root)
    ingest(store, read_feeds(spark, root), "landed")
    return store.read("txs", LEDGER["txs"])


def _judged(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    feeds = read_feeds(spark, root)
    return ops.judge_sightings(feeds.tx_sightings, ops.known_blocks(ledger.blocks, feeds.block_sightings))


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Violated rules per sighting; the violating sightings are written to a quarantine table."""
    judged = _judged(spark, root)
    store = _fresh_store(spark, root)
    store.commit("checked", {"quarantine": ops.quarantine_rows(judged)})
    q = store.read("quarantine", QUARANTINE)
    return q.select("seq", F.explode("reasons").alias("reason")).distinct()


def _merge_one(spark: SparkSession, root: str, table: str, build) -> DataFrame:
    store = _fresh_store(spark, root)
    ledger = stored_ledger(store)
    feeds = read_feeds(spark, root)
    valid = ops.valid_sightings(
        ops.judge_sightings(feeds.tx_sightings, ops.known_blocks(ledger.blocks, feeds.block_sightings))
    )
    store.commit("landed", {table: build(ledger, feeds, valid)})
    return store.read(table, LEDGER[table])


def _winners(feeds: Feeds, valid: DataFrame) -> DataFrame:
    return ops.with_payload(ops.first_sightings(valid), feeds.tx_sightings)


def insert_txs_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent merge of newly sighted transactions into ``txs``."""
    return _merge_one(spark, root, "txs", lambda lg, f, v: ops.new_txs(
        _winners(f, v), lg.txs, flatten_mempool(f.mempool_polls)))


def insert_tx_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent merge of output class counts into ``tx_features``."""
    return _merge_one(spark, root, "tx_features", lambda lg, f, v: ops.new_tx_features(
        _winners(f, v), lg.tx_features))


def insert_txouts_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent merge of classified outputs into ``txouts``."""
    return _merge_one(spark, root, "txouts", lambda lg, f, v: ops.new_txouts(
        _winners(f, v), lg.txouts))


def append_relations_job(spark: SparkSession, root: str) -> DataFrame:
    """Append one link per valid in-block sighting to ``relations``, repeats kept."""
    return _merge_one(spark, root, "relations", lambda lg, f, v: ops.new_relations(v))


def ingest_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge block announcements into ``blocks``; the earliest announcement wins."""
    return _merge_one(spark, root, "blocks", lambda lg, f, v: ops.new_blocks(
        f.block_sightings, lg.blocks))


def read_tx_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Transaction sightings with their txid and in-block flag, one row per record."""
    return read_tx_feed(read_feed(spark, root, "tx_sightings"))


def tx_identity_job(spark: SparkSession, root: str) -> DataFrame:
    """Id, display form and size of each distinct sighted transaction."""
    return ops.tx_identity(read_feed(spark, root, "tx_sightings"))


def flatten_mempool_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction listed in each mempool snapshot."""
    return flatten_mempool(read_feed(spark, root, "mempool_polls"))


def fee_to_satoshi_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot fees converted to integer satoshis."""
    return fee_to_satoshi(flatten_mempool(read_feed(spark, root, "mempool_polls")))


def enrich_fees_job(spark: SparkSession, root: str) -> DataFrame:
    """Fee and priority of each pool sighting from the first snapshot within 250 ms."""
    sightings = read_feed(spark, root, "tx_sightings")
    entries = flatten_mempool(read_feed(spark, root, "mempool_polls"))
    return ops.enrich_fees(ops.pool_sightings(sightings), entries)


def explode_outputs_job(spark: SparkSession, root: str) -> DataFrame:
    """One classified row per output of each distinct sighted transaction."""
    return ops.explode_outputs(ops.distinct_outputs(read_feed(spark, root, "tx_sightings")))


def script_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct output script of the feed with its standard class."""
    return ops.script_classes(read_feed(spark, root, "tx_sightings"))


def output_class_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Outputs per script class for each distinct sighted transaction."""
    return ops.output_class_counts(ops.distinct_outputs(read_feed(spark, root, "tx_sightings")))


def dominant_kind_job(spark: SparkSession, root: str) -> DataFrame:
    """The kind each stored transaction's output class counts imply."""
    lg = read_ledger(spark, root)
    return ops.dominant_kind_of(lg.txs, lg.tx_features)


def parse_live_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the live relay's JSON messages."""
    return parse_live_feed(read_feed(spark, root, "live_messages"))


def route_live_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Live transaction and block messages with one id column."""
    return route_live_events(parse_live_feed(read_feed(spark, root, "live_messages")))
