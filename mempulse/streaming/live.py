"""Live pane counts per sliding one-minute window, by type, kind and size band.

Each micro-batch adds its own counts per ``(window, type, kind, size_band)`` to an append-only
table; the result is their sum. Counting is associative, so no window state is kept in the
stream, nothing is dropped for lateness (event ``time``, not arrival, picks the window), and a
replayed batch is skipped by its commit id, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mempulse.functions.scalars import size_band
from mempulse.sources.feeds import parse_live_feed, route_live_events
from mempulse.sources.store import TableStore

WINDOW = "1 minute"
SLIDE = "15 seconds"

WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("type", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("size_band", T.StringType()),
    T.StructField("count", T.LongType()),
])

KEYS = ["window_start", "window_end", "type", "kind", "size_band"]


def window_counts(messages: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Counts of routed live events per sliding window of their event time."""
    events = route_live_events(parse_live_feed(messages)).where(F.col("time").isNotNull())
    w = F.window("time", window, slide)
    return events.groupBy(
        w.alias("w"), "type", "kind", size_band("size").alias("size_band")
    ).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "type", "kind", "size_band", "count",
    )


def add_counts(store: TableStore, batch: DataFrame, commit_id: str) -> None:
    store.commit(commit_id, {"window_counts": window_counts(batch)})


def live_window_table(store: TableStore) -> DataFrame:
    """Total count per window and group over every batch so far."""
    parts = store.read("window_counts", WINDOW_COUNTS)
    return parts.groupBy(*KEYS).agg(F.sum("count").cast("long").alias("count"))
