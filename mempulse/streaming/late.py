"""Late confirmations: stored transactions without a link at the cut, later seen in a block.

Each micro-batch keeps the in-block sightings of such candidates that break no other rule. Links to
an announced block are appended to ``late_links`` (with their time and ``seq``) and, as plain links,
to ``relations``; the others wait until their block is announced, in whatever order the feeds land.
There is no watermark: a block sighting of any age is accepted. The result picks, per candidate, its
earliest late sighting by ``(seen_at, seq)`` and measures the wait against the merged blocks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mempulse.functions.scalars import micros_between
from mempulse.operators import ingest as ops
from mempulse.operators.keys import absent_from
from mempulse.operators.states import forgotten, mempool
from mempulse.schemas import LEDGER
from mempulse.sources.store import TableStore

LATE_LINKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("txid", T.BinaryType()),
    T.StructField("block", T.BinaryType()),
    T.StructField("seen_at", T.TimestampNTZType()),
])


def candidates(txs: DataFrame, relations: DataFrame) -> DataFrame:
    """Stored transactions with no link at all."""
    return txs.select("txid", "firstseen").join(relations.select("txid"), "txid", "left_anti")


def collect_late_links(
    store: TableStore, batch: DataFrame | None, commit_id: str, cands: DataFrame
) -> None:
    """Add a batch's late links and those that waited for a block announced since."""
    blocks = store.read("blocks", LEDGER["blocks"]).select(F.col("hash").alias("block"))
    late = store.read("waiting_links", LATE_LINKS)
    if batch is not None:
        allowed = F.size(F.array_remove("reasons", "unknown_block")) == 0
        fresh = (
            ops.judge_sightings(batch, blocks.withColumnRenamed("block", "hash"))
            .where(F.col("block_hash").isNotNull() & allowed)
            .select("seq", "txid", F.col("block_hash").alias("block"), "seen_at")
            .join(cands.select("txid"), "txid", "left_semi")
            .select(*LATE_LINKS.fieldNames())
        )
        done = store.read("late_links", LATE_LINKS).select("seq")
        late = late.unionByName(absent_from(fresh, done, "seq"))
    late = late.dropDuplicates(["seq"])
    announced = late.join(blocks, "block", "left_semi").select(*LATE_LINKS.fieldNames())
    store.commit(
        commit_id,
        {
            "late_links": announced,
            "relations": announced.select("txid", "block"),
            "waiting_links": late.join(blocks, "block", "left_anti").select(*LATE_LINKS.fieldNames()),
        },
        replace=["waiting_links"],
    )


def late_confirmations(
    store: TableStore,
    txs: DataFrame,
    relations_at_cut: DataFrame,
    merged_blocks: DataFrame,
    as_of: datetime | str,
) -> DataFrame:
    """Per candidate with a late link: its earliest block, wait and state at the cut."""
    links = store.read("late_links", LATE_LINKS)
    first = links.groupBy("txid").agg(F.min(F.struct("seen_at", "seq", "block")).alias("f"))
    state = (
        mempool(txs, relations_at_cut, as_of).select("txid", F.lit("mempool").alias("state_before"))
        .unionByName(
            forgotten(txs, relations_at_cut, as_of).select(
                "txid", F.lit("forgotten").alias("state_before"))
        )
    )
    blocks = merged_blocks.select(F.col("hash").alias("block"), F.col("firstseen").alias("_bseen"))
    return (
        first.select("txid", F.col("f.block").alias("block"))
        .join(txs.select("txid", "firstseen"), "txid")
        .join(blocks, "block", "left")
        .join(state, "txid", "left")
        .select(
            "txid", "block",
            micros_between("firstseen", "_bseen").alias("conf_us"),
            "state_before",
        )
    )
