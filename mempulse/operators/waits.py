"""Waits counted once per transaction, those not mined yet included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mempulse.functions.scalars import micros_between
from mempulse.functions.timeparams import ntz
from mempulse.operators.states import EPS_US, HOUR_US, lastweek


def first_waits(
    txs: DataFrame, relations: DataFrame, blocks: DataFrame, as_of: datetime | str, *keep: str
) -> DataFrame:
    """Last-week transactions with ``firstseen``, the columns ``keep``, ``linked`` and ``wait_us``.

    ``linked`` tells whether any link exists, to a known block or not; ``wait_us`` is the shortest wait
    for a known block. Links are reduced to one row per transaction before they meet ``txs``.
    """
    seen = blocks.select(F.col("hash").alias("block"), F.col("firstseen").alias("_seen"))
    first = relations.select("txid", "block").distinct().join(seen, "block", "left").groupBy("txid").agg(
        F.min("_seen").alias("_first"), F.lit(True).alias("_linked")
    )
    return lastweek(txs, as_of).select("txid", "firstseen", *keep).join(first, "txid", "left").select(
        "firstseen",
        *keep,
        F.coalesce("_linked", F.lit(False)).alias("linked"),
        micros_between("firstseen", "_first").alias("wait_us"),
    )


def wait_survival(waits: DataFrame, as_of: datetime | str, eps_us: int = EPS_US) -> DataFrame:
    """Per kind and hour, the share of transactions still waiting (the Kaplan-Meier estimate).

    ``waits`` comes from :func:`first_waits` with ``kind``. Unmined transactions are at risk up to
    their age; those first seen with their block, or linked to unknown blocks only, are left out.
    """
    until = F.when(F.col("linked"), F.col("wait_us")).otherwise(micros_between("firstseen", ntz(as_of)))
    counted = waits.where((F.col("firstseen") < ntz(as_of)) & (~F.col("linked") | (F.col("wait_us") > eps_us)))
    hours = counted.groupBy("kind", F.call_function("div", until, F.lit(HOUR_US)).alias("hour")).agg(
        F.count("*").alias("left"), F.count_if("linked").alias("mined")
    )
    # From here on there is one row per kind and hour.
    grid = hours.groupBy(F.col("kind").alias("_kind")).agg(F.max("hour").alias("last")).select(
        "_kind", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("_hour")
    )
    same = F.col("kind").eqNullSafe(F.col("_kind")) & (F.col("hour") == F.col("_hour"))
    filled = grid.join(hours, same, "left").select(
        F.col("_kind").alias("kind"),
        F.col("_hour").cast("int").alias("hour"),
        F.coalesce("left", F.lit(0)).alias("left"),
        F.coalesce("mined", F.lit(0)).alias("mined"),
    )
    by_hour = Window.partitionBy("kind").orderBy("hour")
    at_risk = F.sum("left").over(by_hour.rowsBetween(0, Window.unboundedFollowing))
    survived = F.product(1 - F.col("mined") / F.col("at_risk"))
    return filled.withColumn("at_risk", at_risk).select(
        "kind",
        "hour",
        "at_risk",
        "mined",
        survived.over(by_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("still_waiting"),
    )
