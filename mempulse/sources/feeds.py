"""Decoding the landed feeds: transaction sightings, mempool snapshots and live relay messages.

Each function is a projection or an ``explode`` applied per row, with JSON decoded by
``from_json`` against a fixed schema, so decoding runs inside the scan's task with no shuffle
(only ``read_tx_feed`` deduplicates, on the unique-per-record ``seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mempulse.functions.scalars import coin_to_satoshi, decimal_text_to_double, tx_id, utc_text_to_ntz
from mempulse.schemas import LIVE_MESSAGE, MEMPOOL_ENTRY


def read_tx_feed(sightings: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with its txid and in-block flag.

    Re-delivered records share ``seq`` and are identical; the projection drops ``raw`` and the
    outputs before the deduplicating shuffle, so only narrow rows move.
    """
    narrow = sightings.select(
        "seq",
        "seen_at",
        "block_hash",
        F.col("block_hash").isNotNull().alias("in_block"),
        tx_id("raw").alias("txid"),
        "kind",
        F.size("outputs").alias("_n"),
        F.col("outputs").isNull().alias("_no_outputs"),
    )
    return narrow.dropDuplicates(["seq"]).select(
        "seq", "seen_at", "block_hash", "in_block", "txid", "kind",
        F.when(~F.col("_no_outputs"), F.col("_n")).cast("int").alias("n_outputs"),
    )


# The parser otherwise takes the words NaN and Infinity, which JSON doesn't have.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def json_members(text: Column | str) -> Column:
    """The members of a JSON object as text by name; NULL unless ``text`` is one valid object.

    Parsed as the only element of an array, because a parser that reads a bare object ignores
    what follows it.
    """
    wrapped = F.concat(F.lit("["), F.col(text) if isinstance(text, str) else text, F.lit("]"))
    objects = F.from_json(wrapped, _OBJECTS, {**STRICT, "mode": "PERMISSIVE"})
    return F.when(F.size(objects) == 1, objects[0])


def flatten_mempool(polls: DataFrame) -> DataFrame:
    """One row per member of each snapshot body: ``polled_at, txid, fee, startingpriority, size``.

    Bodies that are NULL, truncated or not a JSON object decode to NULL and give no rows. Member
    names are the display-form txids as written. Each member is decoded by itself, so one that
    isn't an object only has NULL fields.
    """
    members = polls.select("polled_at", F.explode(json_members("body")).alias("txid", "member"))
    entry = F.from_json("member", MEMPOOL_ENTRY).alias("e")
    return members.select("polled_at", "txid", entry).select(
        "polled_at",
        "txid",
        F.col("e.fee").alias("fee"),
        F.col("e.startingpriority").alias("startingpriority"),
        F.col("e.size").alias("size"),
    )


def fee_to_satoshi(entries: DataFrame) -> DataFrame:
    """Snapshot entries with a fee, converted from whole coins to rounded integer satoshis."""
    return entries.where(F.col("fee").isNotNull()).select(
        "polled_at", "txid", coin_to_satoshi("fee").alias("fee_sat")
    )


def parse_live_feed(messages: DataFrame) -> DataFrame:
    """Typed rows from the live relay's JSON lines; lines that are not complete objects give none.

    ``size`` may be a number or a numeric string, so it is decoded as text and converted if
    it is a decimal number; ``time`` is a full ISO-8601 instant parsed to ``timestamp_ntz``.
    """
    valid = messages.where(json_members("line").isNotNull())
    m = F.from_json(F.col("line"), LIVE_MESSAGE)
    return valid.select("received_at", m.alias("m")).select(
        "received_at",
        F.col("m.type").alias("type"),
        F.col("m.txid").alias("txid"),
        F.col("m.hash").alias("hash"),
        F.col("m.kind").alias("kind"),
        decimal_text_to_double("m.size").alias("size"),
        utc_text_to_ntz(F.col("m.time")).alias("time"),
    )


def route_live_events(parsed: DataFrame) -> DataFrame:
    """Transactions and blocks only (case-sensitive types), with one ``id`` for both."""
    return parsed.where(F.col("type").isin("tx", "block")).select(
        "received_at",
        "type",
        F.when(F.col("type") == "tx", F.col("txid")).otherwise(F.col("hash")).alias("id"),
        "kind",
        "size",
        "time",
    )
