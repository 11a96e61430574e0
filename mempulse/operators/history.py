"""Transaction states at many past instants, from one pass over the ledger."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mempulse.functions.scalars import micros_between
from mempulse.functions.timeparams import ntz, to_datetime
from mempulse.operators.states import EPS_US, HORIZON, WEEK
from mempulse.operators.stats import state_counts_and_wait

_ALWAYS = datetime(1970, 1, 1)


def state_history(
    txs: DataFrame,
    relations: DataFrame,
    blocks: DataFrame,
    times: Iterable[datetime | str],
    week: timedelta = WEEK,
    horizon: timedelta = HORIZON,
    eps_us: int = EPS_US,
) -> DataFrame:
    """State counts and mean wait per kind at each of ``times``, as they would have been then.

    At an instant only transactions and blocks first seen before it are known, and links to later
    blocks don't exist yet; links to blocks without a time or a row always exist. The ledger is
    joined once on ``txid``. Each transaction is then repeated for the instants within ``week``
    of its first sighting, together with its few distinct blocks.
    """
    times = sorted({to_datetime(t) for t in times})
    if not times:
        raise ValueError("no times to report on")
    tx = txs.where((F.col("firstseen") > ntz(times[0] - week)) & (F.col("firstseen") < ntz(times[-1])))
    known = blocks.where(F.col("firstseen").isNotNull()).select(
        F.col("hash").alias("block"), F.col("firstseen").alias("block_seen")
    )
    counted = relations.groupBy("txid", "block").agg(F.count("*").alias("n")).join(known, "block", "left")
    links = counted.groupBy("txid").agg(
        F.min(F.coalesce("block_seen", ntz(_ALWAYS))).alias("linked_from"),
        F.collect_list(F.when(F.col("block_seen").isNotNull(), F.struct("block_seen", "n"))).alias("found_in"),
    )

    def within_week(t):
        age_us = micros_between("firstseen", t)
        return (age_us > 0) & (age_us < week // timedelta(microseconds=1))

    at = tx.select("txid", "kind", "firstseen").join(links, "txid", "left").select(
        "kind", "firstseen", "linked_from", "found_in",
        F.explode(F.filter(F.array(*map(ntz, times)), within_week)).alias("as_of"),
    )
    mined = F.filter("found_in", lambda link: link["block_seen"] < F.col("as_of"))
    rows = at.select("as_of", "kind", "firstseen", "linked_from", F.explode_outer(mined).alias("link"))
    waiting = F.col("linked_from").isNull() | (F.col("linked_from") >= F.col("as_of"))
    age_us = micros_between("firstseen", "as_of")
    horizon_us = horizon // timedelta(microseconds=1)
    rows = rows.withColumn("conf_us", micros_between("firstseen", "link.block_seen"))
    state = (
        F.when(waiting & (age_us < horizon_us), "mempool")
        .when(waiting & (age_us > horizon_us), "forgotten")
        .when(F.col("conf_us") < eps_us, "unseen")
        .when(F.col("conf_us") > eps_us, "confirmed")
    )
    states = rows.select("as_of", "kind", "conf_us", state.alias("state"), F.coalesce("link.n", F.lit(1)).alias("n"))
    return state_counts_and_wait(states, "as_of", "kind")
