"""Watching the network without end: feeds are merged as they land, documents are refreshed beside it.

Four standing streams share one ledger store: block announcements, pool snapshots, sightings, and a
timer that refreshes the published documents. A stream that fails is started again from its
checkpoint. Stopping waits for the batches in progress, so a watch started later on the same store
goes on where this one ended.
"""

from __future__ import annotations

import logging
import os
import threading
import time
from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mempulse.plans.publish import publish
from mempulse.schemas import TX_SIGHTINGS
from mempulse.sources.store import TableStore
from mempulse.streaming import ledger
from mempulse.streaming.fees import land_polls
from mempulse.streaming.refresh import PERIOD, start_refresh, utc_now
from mempulse.streaming.sources import feed_stream, start_batches

_log = logging.getLogger(__name__)


class WatchStopped(RuntimeError):
    """A batch that was about to begin when the watch was stopped; it is done after a restart."""


class NetworkWatch:
    """Standing streams over the feeds that land in ``landing``, merged into ``store``.

    ``disorder`` bounds how much later than newer ones a snapshot may land; fees of transactions are
    settled when the snapshots have passed them by that time. Documents are published every ``period``
    at ``clock()``, from the ledger as it would be if the feeds ended then, so a transaction whose block
    or snapshot is missing counts with what is known about it. A stream may fail ``tries`` times in a
    row before its error is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        store: TableStore,
        disorder: timedelta = timedelta(minutes=5),
        period: str = PERIOD,
        clock: Callable[[], datetime | str] = utc_now,
        ingest_period: str = "1 second",
        max_files: int | None = None,
        tries: int = 5,
    ):
        self.spark, self.landing, self.store = spark, landing, store
        self.disorder, self.period, self.clock = disorder, period, clock
        self.ingest_period, self.max_files, self.tries = ingest_period, max_files, tries
        self.queries: dict[str, StreamingQuery] = {}
        self._failures: dict[str, int] = {}
        self._turns = {stage: threading.Lock() for stage in ("blocks", "polls", "sightings", "refresh")}
        self._stopped = threading.Event()

    # ------------------------------------------------------------------ stages

    def _in_turn(self, stage: str, handle: Callable[[TableStore, DataFrame, str], object]):
        """``handle`` as a step that a stop waits for, and that doesn't begin after one."""

        def run(store: TableStore, batch: DataFrame, commit_id: str) -> None:
            with self._turns[stage]:
                if self._stopped.is_set():
                    raise WatchStopped(commit_id)
                handle(store, batch, commit_id)
                self._failures[stage] = 0

        return run

    def _merge(self, store: TableStore, batch: DataFrame | None, commit_id: str) -> None:
        ledger.merge_sightings(store, batch, commit_id, disorder=self.disorder)

    def _merge_held(self) -> None:
        """Judge held sightings again if blocks or snapshots have landed since; call it in turn."""
        landed, merged = self.store.version(["blocks", "entries"]), self.store.version(["held"])
        if landed > merged and not self.store.read("held", TX_SIGHTINGS).isEmpty():
            self._merge(self.store, None, f"held-{landed}")

    def _publish(self, store: TableStore, as_of: datetime | str, commit_id: str) -> None:
        # A running merge judges what is held by itself.
        if self._turns["sightings"].acquire(blocking=False):
            try:
                self._merge_held()
            finally:
                self._turns["sightings"].release()
        publish(store, as_of, commit_id, ledger.ledger_now(store))

    def _refresh(self, store: TableStore, as_of: datetime | str, commit_id: str) -> None:
        with self._turns["refresh"]:
            if not self._stopped.is_set():
                self._publish(store, as_of, commit_id)

    def _start(self, stage: str) -> None:
        checkpoints = os.path.join(self.store.root, "_checkpoints")
        if stage == "refresh":
            folder = os.path.join(checkpoints, stage)
            self.queries[stage] = start_refresh(self.spark, self.store, folder, self.period, self.clock, self._refresh)
            return
        feed, handle = {
            "blocks": ("block_sightings", ledger.merge_blocks),
            "polls": ("mempool_polls", land_polls),
            "sightings": ("tx_sightings", self._merge),
        }[stage]
        stream = feed_stream(self.spark, self.landing, feed, self.max_files)
        trigger = {"processingTime": self.ingest_period}
        self.queries[stage] = start_batches(stream, self.store, stage, self._in_turn(stage, handle), checkpoints, trigger)

    # ------------------------------------------------------------------ life

    def start(self) -> NetworkWatch:
        self._stopped.clear()
        for stage in self._turns:
            self._start(stage)
        return self

    def mend(self) -> None:
        """Start streams that have failed again; raise the error of one that keeps failing."""
        for stage, query in list(self.queries.items()):
            if query.isActive or self._stopped.is_set():
                continue
            self._failures[stage] = self._failures.get(stage, 0) + 1
            if self._failures[stage] >= self.tries:
                raise query.exception() or RuntimeError(f"{stage} ended")
            _log.warning("%s failed and is started again: %s", stage, query.exception())
            self._start(stage)

    def run(self, check_every: float = 1.0) -> None:
        """Keep the streams going until :meth:`stop` is called, for instance by a signal handler."""
        while not self._stopped.wait(check_every):
            self.mend()

    def catch_up(self) -> None:
        """Wait until everything that has landed by now is merged, and publish it."""
        for stage in ("blocks", "polls", "sightings"):
            while True:
                self.mend()
                try:
                    self.queries[stage].processAllAvailable()
                    break
                except StreamingQueryException:
                    time.sleep(0.1)
        with self._turns["refresh"]:
            self._publish(self.store, self.clock(), f"caught-up-{self.store.version()}")

    def stop(self) -> None:
        """End after the batches in progress; what has landed since is left for the next start."""
        with ExitStack() as all_turns:
            for turn in self._turns.values():
                all_turns.enter_context(turn)
            self._stopped.set()
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> NetworkWatch:
        return self.start()

    def __exit__(self, *_: object) -> None:
        self.stop()
