"""Streaming deduplication of sightings: each transaction's first arrival, emitted once.

Spark's state store keeps each txid's sighting with the smallest ``seq`` and the time of the batches
that first and last saw it. A batch's result holds the txids it saw; those it saw first are emitted.
So a batch reads and writes the state of its own txids only, however many came before. Repeats and
re-delivered copies are dropped however late they come; nothing is time-bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mempulse.functions.scalars import tx_id
from mempulse.sources.store import TableStore

FIRST_SEEN = T.StructType([
    T.StructField("txid", T.BinaryType()),
    T.StructField("seq", T.LongType()),
    T.StructField("seen_at", T.TimestampNTZType()),
    T.StructField("block_hash", T.BinaryType()),
    T.StructField("kind", T.StringType()),
])


def first_arrivals(sightings: DataFrame) -> DataFrame:
    """Per txid its sighting with the smallest ``seq``, and when it was first and last seen.

    The time is that of the micro-batch, the same for all its rows and also when it is repeated.
    """
    rows = sightings.where(F.col("raw").isNotNull() & F.col("seen_at").isNotNull()).select(
        tx_id("raw").alias("txid"), "seq", "seen_at", "block_hash", "kind", F.current_timestamp().alias("now")
    )
    return rows.groupBy("txid").agg(
        F.min(F.struct("seq", "seen_at", "block_hash", "kind")).alias("arrival"),
        F.min("now").alias("began"),
        F.max("now").alias("now"),
    )


def emit_first_seen(store: TableStore, arrivals: DataFrame, commit_id: str) -> None:
    """Append the transactions that the batch saw first."""
    new = arrivals.where(F.col("began") == F.col("now")).select("txid", "arrival.*")
    store.commit(commit_id, {"first_seen": new.select(*FIRST_SEEN.fieldNames())})


def first_seen_table(store: TableStore) -> DataFrame:
    return store.read("first_seen", FIRST_SEEN)
