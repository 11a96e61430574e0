"""Feed decoding and ledger merges against their reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from mempulse.operators import sql
from mempulse.plans import ingest

from .conftest import scale_dir
from .helpers import assert_same, spark_rows

JOBS = {
    "read_tx_feed": ingest.read_tx_feed_job,
    "tx_identity": ingest.tx_identity_job,
    "flatten_mempool": ingest.flatten_mempool_job,
    "fee_to_satoshi": ingest.fee_to_satoshi_job,
    "enrich_fees": ingest.enrich_fees_job,
    "explode_outputs": ingest.explode_outputs_job,
    "script_class": ingest.script_class_job,
    "output_class_counts": ingest.output_class_counts_job,
    "dominant_kind": ingest.dominant_kind_job,
    "parse_live_feed": ingest.parse_live_feed_job,
    "route_live_events": ingest.route_live_events_job,
    "check_constraints": ingest.check_constraints_job,
    "ingest_blocks": ingest.ingest_blocks_job,
    "append_relations": ingest.append_relations_job,
    "insert_txouts": ingest.insert_txouts_job,
    "insert_tx_features": ingest.insert_tx_features_job,
    "insert_txs": ingest.insert_txs_job,
    "ingest_feeds": ingest.ingest_feeds_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_judging_without_broadcast_matches(spark, scale):
    from mempulse.operators import ingest as ops
    from mempulse.sources.tables import read_ledger

    root = scale_dir(scale)
    feeds = ingest.read_feeds(spark, root)
    known = ops.known_blocks(read_ledger(spark, root).blocks, feeds.block_sightings)
    broadcast = ops.judge_sightings(feeds.tx_sightings, known)
    shuffled = ops.judge_sightings(feeds.tx_sightings, known, max_broadcast=0)
    assert_same(spark_rows(shuffled), spark_rows(broadcast))
