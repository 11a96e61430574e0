"""Data-quality reports over a stored ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mempulse.functions.scalars import byte_size, dominant_kind, micros_between, tx_id
from mempulse.schemas import FEATURE_CLASSES, KINDS
from mempulse.sources.tables import Ledger, scan_ledger

# The rules every stored table keeps.
LEDGER_RULES = {
    "txs": ("key", "kind", "features", "raw", "fee"),
    "tx_features": ("key", "reference", "outputs"),
    "txouts": ("key", "kind", "reference"),
    "blocks": ("key",),
    "relations": ("reference",),
}


def kind_mismatch(txs: DataFrame, features: DataFrame) -> DataFrame:
    """Stored transactions whose stored kind differs from the kind their output counts imply.

    The implied kind follows the ledger's precedence rule (pubkeyhash when a transaction has no
    counts row). A NULL stored kind is a mismatch; so is every ``bulletin`` transaction, a kind
    that only a feed can supply. One row per stored row and counts row, so repeats repeat. It is
    one join of ``txs`` to ``tx_features``, both shuffled on ``txid``; nothing is broadcast.
    """
    f = features.select("txid", *FEATURE_CLASSES)
    implied = dominant_kind({c: F.col(c) for c in FEATURE_CLASSES})
    return (
        txs.select("txid", "kind", "firstseen")
        .join(f, "txid", "left")
        .select("txid", "kind", implied.alias("implied_kind"), "firstseen")
        .where(~F.col("kind").eqNullSafe(F.col("implied_kind")))
    )


def competing_blocks(relations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs of stored blocks that share transactions, whose links count twice in the statistics.

    Transactions found in the same set of blocks are counted together before pairs are formed.
    ``block_a`` is the smaller hash; ``gap_us`` is how much later ``block_b`` was announced.
    """
    times = blocks.where(F.col("hash").isNotNull()).groupBy("hash").agg(F.min("firstseen").alias("seen"))
    links = relations.where(F.col("txid").isNotNull()).join(
        times.select(F.col("hash").alias("block")), "block", "left_semi"
    )
    shared = (
        links.groupBy("txid").agg(F.sort_array(F.collect_set("block")).alias("found_in"))
        .where(F.size("found_in") > 1)
        .groupBy("found_in").agg(F.count("*").alias("txs"))
    )
    first = shared.select("found_in", "txs", F.posexplode("found_in").alias("place", "block_a"))
    later = F.slice("found_in", F.col("place") + 2, F.size("found_in"))
    pairs = first.select("block_a", F.explode(later).alias("block_b"), "txs")
    counted = pairs.groupBy("block_a", "block_b").agg(F.sum("txs").alias("shared_txs"))
    a = times.select(F.col("hash").alias("block_a"), F.col("seen").alias("_a"))
    b = times.select(F.col("hash").alias("block_b"), F.col("seen").alias("_b"))
    return counted.join(a, "block_a").join(b, "block_b").select(
        "block_a", "block_b", "shared_txs", micros_between("_a", "_b").alias("gap_us")
    )


def ledger_findings(ledger: Ledger) -> DataFrame:
    """The keys of stored rows that break a rule of :data:`LEDGER_RULES`, with the number of rows.

    ``table_name, rule, txid, vout, hash, n``: key columns that a table lacks are NULL, and ``hash``
    is a link's block. Rules on single rows need no shuffle; repeated links are counted together
    before they are looked up.
    """
    txs, features, outs = ledger.txs, ledger.tx_features, ledger.txouts
    blocks, links = ledger.blocks, ledger.relations.groupBy("txid", "block").agg(F.count("*").alias("n"))
    found = []

    def add(table: str, rule: str | Column, rows: DataFrame) -> None:
        keys = {"txid": "binary", "vout": "int", "hash": "binary"}
        rule = F.lit(rule) if isinstance(rule, str) else rule
        found.append(rows.select(
            F.lit(table).alias("table_name"), rule.alias("rule"),
            *(F.col(k) if k in rows.columns else F.lit(None).cast(t).alias(k) for k, t in keys.items()),
            F.col("n") if "n" in rows.columns else F.lit(1).cast("long").alias("n"),
        ))

    for table, rows, key in (("txs", txs, ["txid"]), ("tx_features", features, ["txid"]),
                             ("txouts", outs, ["txid", "vout"]), ("blocks", blocks, ["hash"])):
        repeated = rows.select(*key).dropna().groupBy(*key).agg(F.count("*").alias("n"))
        add(table, "key", repeated.where(F.col("n") > 1))

    unknown_kind = ~F.coalesce(F.col("kind").isin(*KINDS), F.lit(True))
    extra, fee, priority = F.col("extra"), F.col("fee"), F.col("priority")
    fee_ok = (
        (extra & fee.isNotNull() & priority.isNotNull())
        | (~extra & (fee == 0) & (priority == 0))
        | (extra.isNull() & fee.isNull() & priority.isNull())
    )
    other_size = F.coalesce(byte_size("raw") != F.col("size"), F.lit(False))
    raw_wrong = F.col("raw").isNotNull() & (~tx_id("raw").eqNullSafe(F.col("txid")) | other_size)
    broken = F.array_compact(F.array(
        F.when(unknown_kind, "kind"),
        F.when(~F.coalesce(fee_ok, F.lit(False)), "fee"),
        F.when(raw_wrong, "raw"),
    ))
    add("txs", F.col("broken"), txs.select("txid", F.explode(broken).alias("broken")))
    add("txouts", "kind", outs.where(unknown_kind))

    add("txs", "features", txs.select("txid").join(features, "txid", "left_anti"))
    for table, rows in (("tx_features", features.select("txid")), ("txouts", outs.select("txid", "vout"))):
        add(table, "reference", rows.where(F.col("txid").isNotNull()).join(txs, "txid", "left_anti"))
    known_tx = txs.select("txid").distinct().withColumn("tx_known", F.lit(True))
    known_block = blocks.select(F.col("hash").alias("block")).distinct().withColumn("block_known", F.lit(True))
    looked_up = links.join(known_block, "block", "left").join(known_tx, "txid", "left")
    lost = (F.col("txid").isNotNull() & F.col("tx_known").isNull()) | (
        F.col("block").isNotNull() & F.col("block_known").isNull()
    )
    add("relations", "reference", looked_up.where(lost).withColumnRenamed("block", "hash"))

    stored = outs.groupBy("txid").agg(*(F.count_if(F.col("kind") == c).alias(f"{c}_stored") for c in FEATURE_CLASSES))
    differs = [F.coalesce(F.col(c), F.lit(0)) != F.coalesce(f"{c}_stored", F.lit(0)) for c in FEATURE_CLASSES]
    add("tx_features", "outputs", features.join(stored, "txid", "left").where(reduce(Column.__or__, differs)))
    return reduce(DataFrame.unionByName, found)


def audit_summary(ledger: Ledger, findings: DataFrame) -> DataFrame:
    """Per table and rule, the rows checked and the rows of ``findings``, rules kept included."""
    rules = [(table, rule) for table, names in LEDGER_RULES.items() for rule in names]
    rules = findings.sparkSession.createDataFrame(rules, "table_name string, rule string")
    broken = findings.groupBy("table_name", "rule").agg(F.sum("n").alias("violations"))
    return (
        rules.join(scan_ledger(ledger), "table_name").join(broken, ["table_name", "rule"], "left")
        .select("table_name", "rule", F.col("row_count").alias("checked"), F.coalesce("violations", F.lit(0)).alias("violations"))
    )
