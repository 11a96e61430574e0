"""A standing job that republishes the statistics on a fixed period, also while feeds are idle.

A ``rate`` source drives a micro-batch every period even when no ledger rows arrive (states
change as time passes). Each micro-batch publishes the snapshot with ``as_of`` equal to its own
start time as one replacing commit, so a failed refresh leaves the previous four rows in place
and ``latest`` is only ever written together with its documents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mempulse.plans.publish import publish
from mempulse.sources.store import TableStore

PERIOD = "10 seconds"
_log = logging.getLogger(__name__)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def start_refresh(
    spark: SparkSession,
    store: TableStore,
    checkpoint: str,
    period: str = PERIOD,
    clock: Callable[[], datetime] = utc_now,
    publish_at: Callable[[TableStore, datetime, str], object] = publish,
) -> StreamingQuery:
    """Start the refresh loop; every trigger publishes at ``clock()`` taken at its start."""
    ticks: DataFrame = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def refresh(_batch: DataFrame, batch_id: int) -> None:
        try:
            publish_at(store, clock(), f"refresh-{batch_id}")
        except Exception:
            # The previous documents stay; the next tick tries again.
            _log.exception("refresh %d failed", batch_id)

    return (
        ticks.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=period)
        .start()
    )


def refreshes(store: TableStore) -> int:
    """Number of refreshes committed so far."""
    return sum(1 for c in store.commits() if c.id.startswith("refresh-"))
