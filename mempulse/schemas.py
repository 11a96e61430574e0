"""Fixed schemas of the ledger tables, the landed feeds and the published documents.

Every table is read with an explicit ``StructType``; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction kinds in their declared (display and sort) order.
KINDS = ("pubkeyhash", "multisig", "nulldata", "scripthash", "pubkey", "bulletin", "nonstandard")

# Output script classes as stored in tx_features, in column order.
FEATURE_CLASSES = ("nonstandard", "pubkey", "pubkeyhash", "scripthash", "multisig", "nulldata")

# Precedence used to derive a transaction's kind from its output class counts:
# the first class with a positive count wins, otherwise pubkeyhash.
KIND_PRECEDENCE = ("nonstandard", "nulldata", "multisig", "scripthash", "pubkey")

TXS = T.StructType([
    T.StructField("txid", T.BinaryType()),
    T.StructField("kind", T.StringType()),
    T.StructField("firstseen", T.TimestampNTZType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("extra", T.BooleanType()),
    T.StructField("priority", T.DoubleType()),
    T.StructField("fee", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

TX_FEATURES = T.StructType(
    [T.StructField("txid", T.BinaryType())]
    + [T.StructField(c, T.IntegerType()) for c in FEATURE_CLASSES]
)

TXOUTS = T.StructType([
    T.StructField("txid", T.BinaryType()),
    T.StructField("vout", T.IntegerType()),
    T.StructField("val", T.LongType()),
    T.StructField("kind", T.StringType()),
])

BLOCKS = T.StructType([
    T.StructField("hash", T.BinaryType()),
    T.StructField("firstseen", T.TimestampNTZType()),
    T.StructField("prevhash", T.BinaryType()),
])

RELATIONS = T.StructType([
    T.StructField("txid", T.BinaryType()),
    T.StructField("block", T.BinaryType()),
])

LEDGER = {
    "txs": TXS,
    "tx_features": TX_FEATURES,
    "txouts": TXOUTS,
    "blocks": BLOCKS,
    "relations": RELATIONS,
}

OUTPUT = T.StructType([
    T.StructField("val", T.LongType()),
    T.StructField("script", T.BinaryType()),
])

TX_SIGHTINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("seen_at", T.TimestampNTZType()),
    T.StructField("block_hash", T.BinaryType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("kind", T.StringType()),
    T.StructField("outputs", T.ArrayType(OUTPUT)),
])

BLOCK_SIGHTINGS = T.StructType([
    T.StructField("hash", T.BinaryType()),
    T.StructField("seen_at", T.TimestampNTZType()),
])

MEMPOOL_POLLS = T.StructType([
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

LIVE_MESSAGES = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

FEEDS = {
    "tx_sightings": TX_SIGHTINGS,
    "block_sightings": BLOCK_SIGHTINGS,
    "mempool_polls": MEMPOOL_POLLS,
    "live_messages": LIVE_MESSAGES,
}

# One entry of a mempool snapshot, as the node's pool listing reports it.
MEMPOOL_ENTRY = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("startingpriority", T.DoubleType()),
])

# One relayed live message. ``size`` may be a JSON number or a string, so it is read as text.
LIVE_MESSAGE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("txid", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("time", T.StringType()),
])

HISTOGRAM_ROW = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("count", T.LongType()),
])

RESULTS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A withheld sighting with every rule it breaks.
QUARANTINE = T.StructType(
    TX_SIGHTINGS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)
