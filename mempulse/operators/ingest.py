"""Turning landed sightings into ledger rows: validation, first-sighting winners, fee enrichment
and insert-if-absent merges.

Scale notes:

* Every per-row derivation (txid, script classes, class counts, validity) is a projection that
  runs in the scan's task.
* Winners are chosen with ``min(struct(seen_at, seq, ...))`` per txid, an aggregate with a
  map-side partial step, so a transaction rebroadcast millions of times collapses to one row
  per input partition before the shuffle instead of landing whole in one task.
* The set of known blocks is bounded by the chain's growth (one block per ~10 minutes, 32-byte
  hashes: a few MB per decade), so it is broadcast after its count is checked; past the limit
  the join shuffles, with pool sightings (block NULL) keyed apart so they never funnel into one
  shuffle partition.
* Fee lookup is a band join: both sides carry a coarse time bucket, so the equi-join key is
  ``(txid, bucket)`` and the many snapshot entries of one hot transaction spread over buckets.
* Merges with stored tables are anti-joins on the key columns only.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mempulse.functions.scalars import (
    byte_size,
    class_counts,
    coin_to_satoshi,
    display_hex,
    epoch_us,
    dominant_kind,
    output_classes,
    script_class,
    tx_id,
)
from mempulse.schemas import FEATURE_CLASSES, KINDS, QUARANTINE, TX_FEATURES

FEE_WAIT = timedelta(milliseconds=250)

REASONS = ("missing_seen_at", "missing_raw", "missing_outputs", "bad_kind", "unknown_block")


def known_blocks(blocks: DataFrame, block_sightings: DataFrame) -> DataFrame:
    """Hashes of stored and announced blocks: the blocks a sighting may name."""
    return blocks.select("hash").unionByName(block_sightings.select("hash")).distinct()


# Most known-block hashes a sighting batch is joined to by broadcast: 32-byte hashes, so about
# 100 MB in executor memory. The chain adds one block per ~10 minutes (~53,000 a year), so a
# real ledger stays far below it; a feed of junk hashes falls back to a shuffle join.
MAX_BROADCAST_BLOCKS = 2_000_000


def judge_sightings(
    sightings: DataFrame, known: DataFrame, max_broadcast: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Each sighting with its txid and the list of rules it breaks (``reasons``, empty if valid).

    Rules: ``seen_at``, ``raw`` and ``outputs`` present; ``kind`` NULL or exactly one of the
    declared kinds (case and white space count); ``block_hash`` NULL or a known block.

    The known hashes are counted first (a small job over block tables) and broadcast only when
    at most ``max_broadcast``. Beyond that both sides are shuffled on the hash; pool sightings,
    whose hash is NULL, then join on their own ``seq`` in a key space no hash can match, so they
    spread over all partitions instead of gathering in the one that holds NULL.
    """
    hashes = known.select(F.col("hash").alias("_k")).where(F.col("_k").isNotNull())
    if hashes.count() <= max_broadcast:
        k = F.broadcast(hashes.select(F.col("_k").alias("block_hash"), F.lit(True).alias("_known")))
        s = sightings.join(k, "block_hash", "left")
    else:
        no_block = F.col("block_hash").isNull()
        keyed = sightings.select(
            "*",
            no_block.alias("_pool"),
            F.when(no_block, F.col("seq").cast("string").cast("binary"))
            .otherwise(F.col("block_hash")).alias("_k"),
        )
        k = hashes.select(F.lit(False).alias("_pool"), "_k", F.lit(True).alias("_known"))
        s = keyed.join(k, ["_pool", "_k"], "left")
    reasons = F.array(
        F.when(F.col("seen_at").isNull(), F.lit("missing_seen_at")),
        F.when(F.col("raw").isNull(), F.lit("missing_raw")),
        F.when(F.col("outputs").isNull(), F.lit("missing_outputs")),
        F.when(F.col("kind").isNotNull() & ~F.col("kind").isin(*KINDS), F.lit("bad_kind")),
        F.when(F.col("block_hash").isNotNull() & F.col("_known").isNull(), F.lit("unknown_block")),
    )
    return s.select(
        "seq", "seen_at", "block_hash", "raw", "kind", "outputs",
        tx_id("raw").alias("txid"),
        F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"),
    )


def violations(judged: DataFrame) -> DataFrame:
    """``(seq, reason)`` per violated rule, re-delivered copies once."""
    return (
        judged.where(F.size("reasons") > 0)
        .select("seq", F.explode("reasons").alias("reason"))
        .distinct()
    )


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """Violating sightings as landed, with their reasons, once per ``seq``."""
    return (
        judged.where(F.size("reasons") > 0)
        .select(*QUARANTINE.fieldNames())
        .dropDuplicates(["seq"])
    )


def valid_sightings(judged: DataFrame) -> DataFrame:
    return judged.where(F.size("reasons") == 0).drop("reasons")


# What is needed to choose between sightings; the transactions themselves are read for winners only.
JUDGED = ("seq", "seen_at", "block_hash", "kind", "txid", "reasons")


def first_sightings(valid: DataFrame) -> DataFrame:
    """The winning sighting per txid: smallest ``(seen_at, seq)`` among valid sightings."""
    best = F.min(F.struct("seen_at", "seq", "block_hash", "kind")).alias("w")
    return valid.groupBy("txid").agg(best).select("txid", "w.*")


def with_payload(winners: DataFrame, sightings: DataFrame) -> DataFrame:
    """Winners with the raw bytes and outputs of their sighting, of which copies may have landed."""
    payload = sightings.select("seq", "raw", "outputs")
    return payload.join(winners, "seq").dropDuplicates(["seq"])


def first_arrivals(valid: DataFrame) -> DataFrame:
    """The first-arriving sighting per txid: smallest ``seq`` among valid sightings."""
    best = F.min(
        F.struct("seq", "seen_at", "block_hash", "kind", "raw", "outputs")
    ).alias("w")
    return valid.groupBy("txid").agg(best).select("txid", "w.*")


# --------------------------------------------------------------------------- fees


def enrich_fees(
    pool: DataFrame, entries: DataFrame, wait: timedelta = FEE_WAIT
) -> DataFrame:
    """Fee and starting priority of each pool sighting from the first snapshot entry listing it
    within ``[seen_at, seen_at + wait]``; otherwise ``extra`` false with 0 and 0.

    ``pool`` has ``seq, txid, seen_at`` (re-delivered copies allowed); ``entries`` is the output
    of :func:`mempulse.sources.feeds.flatten_mempool`. One row per ``seq``.
    """
    wait_us = int(wait / timedelta(microseconds=1))
    width = max(wait_us, 1_000_000)
    p = pool.select(
        "seq", "txid", "seen_at",
        display_hex("txid").alias("_hex"),
        epoch_us("seen_at").alias("_us"),
    )
    p = p.select(
        "*",
        F.explode(
            F.sequence(
                F.call_function("div", F.col("_us"), F.lit(width)),
                F.call_function("div", F.col("_us") + F.lit(wait_us), F.lit(width)),
            )
        ).alias("_bucket"),
    )
    e = entries.select(
        F.col("txid").alias("_ehex"),
        epoch_us("polled_at").alias("_pus"),
        coin_to_satoshi("fee").alias("_fee"),
        F.col("startingpriority").alias("_prio"),
    ).where(F.col("_pus").isNotNull())
    e = e.select("*", F.call_function("div", F.col("_pus"), F.lit(width)).alias("_ebucket"))
    band = (
        (F.col("_hex") == F.col("_ehex"))
        & (F.col("_bucket") == F.col("_ebucket"))
        & (F.col("_pus") >= F.col("_us"))
        & (F.col("_pus") <= F.col("_us") + F.lit(wait_us))
    )
    matched = p.join(e, band, "left")
    first = F.min(
        F.when(F.col("_pus").isNotNull(), F.struct("_pus", "_fee", "_prio"))
    ).alias("m")
    return matched.groupBy("seq", "txid").agg(first).select(
        "seq",
        "txid",
        F.col("m").isNotNull().alias("extra"),
        F.when(F.col("m").isNotNull(), F.col("m._fee")).otherwise(F.lit(0)).cast("long").alias("fee"),
        F.when(F.col("m").isNotNull(), F.col("m._prio")).otherwise(F.lit(0.0)).alias("priority"),
    )


def pool_sightings(sightings: DataFrame) -> DataFrame:
    """Pool sightings (no block) with a time and raw bytes: the ones a fee lookup applies to."""
    return sightings.where(
        F.col("block_hash").isNull() & F.col("seen_at").isNotNull() & F.col("raw").isNotNull()
    ).select("seq", tx_id("raw").alias("txid"), "seen_at")


# --------------------------------------------------------------------------- merges


def new_txs(
    winners: DataFrame, stored_txs: DataFrame, entries: DataFrame, wait: timedelta = FEE_WAIT
) -> DataFrame:
    """``txs`` rows for winners whose txid is not stored yet.

    ``kind`` is the sighting's, or when NULL the dominant class of its outputs. An in-block
    winner has NULL fee fields; a pool winner takes them from :func:`enrich_fees`, which runs
    only on these new winners.
    """
    fresh = winners.join(stored_txs.select("txid"), "txid", "left_anti")
    pool = fresh.where(F.col("block_hash").isNull()).select("seq", "txid", "seen_at")
    fees = enrich_fees(pool, entries, wait).select(
        "seq", F.col("extra").alias("_extra"), F.col("fee").alias("_fee"),
        F.col("priority").alias("_prio"),
    )
    counts = class_counts("_classes")
    return fresh.withColumn("_classes", output_classes("outputs")).join(fees, "seq", "left").select(
        "txid",
        F.coalesce(F.col("kind"), dominant_kind(counts)).alias("kind"),
        F.col("seen_at").alias("firstseen"),
        byte_size("raw").alias("size"),
        F.col("_extra").alias("extra"),
        F.col("_prio").alias("priority"),
        F.col("_fee").alias("fee"),
        "raw",
    )


def output_class_counts(per_tx: DataFrame) -> DataFrame:
    """Outputs per script class for each transaction (``txid, outputs`` in, six int counts out)."""
    counts = class_counts("_classes")
    return per_tx.select("txid", output_classes("outputs").alias("_classes")).select("txid", *[counts[c].alias(c) for c in FEATURE_CLASSES])


def new_tx_features(winners: DataFrame, stored_features: DataFrame) -> DataFrame:
    """``tx_features`` rows for valid txids that have no stored features row."""
    fresh = winners.join(stored_features.select("txid"), "txid", "left_anti")
    return output_class_counts(fresh).select(*TX_FEATURES.fieldNames())


def explode_outputs(per_tx: DataFrame) -> DataFrame:
    """One row per output: ``txid, vout`` (0-based), ``val, script`` and its script class."""
    return per_tx.select("txid", F.posexplode("outputs").alias("vout", "o")).select(
        "txid",
        F.col("vout").cast("int").alias("vout"),
        F.col("o.val").alias("val"),
        F.col("o.script").alias("script"),
        script_class(F.col("o.script")).alias("kind"),
    )


def new_txouts(winners: DataFrame, stored_txouts: DataFrame) -> DataFrame:
    """``txouts`` rows of valid transactions whose ``(txid, vout)`` is not stored yet."""
    rows = explode_outputs(winners).select("txid", "vout", "val", "kind")
    return rows.join(stored_txouts.select("txid", "vout"), ["txid", "vout"], "left_anti")


def new_relations(
    valid: DataFrame, stored: DataFrame | None = None, distinct: bool = False
) -> DataFrame:
    """One link per distinct ``seq`` of a valid in-block sighting (repeats across seqs kept).

    The ledger records every sighting of a transaction in a block, so repeats inflate counts and
    weight the means. With ``distinct`` a link is appended only once per ``(txid, block)``: not
    when ``stored`` (the relations already kept) holds it, nor twice from one batch.
    """
    links = (
        valid.where(F.col("block_hash").isNotNull())
        .select("seq", "txid", F.col("block_hash").alias("block"))
        .dropDuplicates(["seq"])
        .select("txid", "block")
    )
    if not distinct:
        return links
    links = links.dropDuplicates(["txid", "block"])
    if stored is not None:
        links = links.join(stored.select("txid", "block"), ["txid", "block"], "left_anti")
    return links


def new_blocks(block_sightings: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """One row per announced hash not stored yet, first seen at its earliest announcement."""
    first = block_sightings.groupBy("hash").agg(F.min("seen_at").alias("firstseen"))
    return first.join(stored_blocks.select("hash"), "hash", "left_anti").select(
        "hash", "firstseen", F.lit(None).cast("binary").alias("prevhash")
    )


def dominant_kind_of(txs: DataFrame, features: DataFrame) -> DataFrame:
    """Kind implied by each stored transaction's output class counts (pubkeyhash without a row)."""
    f = features.select("txid", *FEATURE_CLASSES)
    counts = {c: F.col(c) for c in FEATURE_CLASSES}
    return txs.select("txid").join(f, "txid", "left").select(
        "txid", dominant_kind(counts).alias("kind")
    )


def tx_identity(sightings: DataFrame) -> DataFrame:
    """Each distinct sighted transaction's id, display form and size in bytes."""
    return (
        sightings.where(F.col("raw").isNotNull())
        .select(tx_id("raw").alias("txid"), byte_size("raw").alias("size"))
        .dropDuplicates(["txid"])
        .select("txid", display_hex("txid").alias("txid_hex"), "size")
    )


def distinct_outputs(sightings: DataFrame) -> DataFrame:
    """One ``(txid, outputs)`` row per transaction with raw bytes and outputs present."""
    return (
        sightings.where(F.col("raw").isNotNull() & F.col("outputs").isNotNull())
        .select(tx_id("raw").alias("txid"), "outputs")
        .dropDuplicates(["txid"])
    )


def script_classes(sightings: DataFrame) -> DataFrame:
    """Each distinct non-NULL output script with its class (classified after deduplication)."""
    scripts = (
        sightings.select(F.explode("outputs").alias("o"))
        .select(F.col("o.script").alias("script"))
        .where(F.col("script").isNotNull())
        .distinct()
    )
    return scripts.select("script", script_class("script").alias("kind"))
