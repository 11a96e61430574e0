"""Transaction states at a reporting instant ``as_of``.

State is never stored; it is derived from the ledger at query time. Age is ``as_of - firstseen``
and wait is ``block.firstseen - tx.firstseen``; every bound is strict:

* ``mempool``   - no link to any block, first seen less than ``horizon`` (72 h) ago;
* ``forgotten`` - no link, first seen between ``week`` (7 d) and ``horizon`` ago;
* ``unseen``    - linked to a known block, wait below ``eps`` (5 us), zero and negative included;
* ``confirmed`` - linked to a known block, wait above ``eps``.

Rows exactly on a bound belong to no state. Windows have no upper bound, so rows later than
``as_of`` stay in. All bounds are literals, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mempulse.functions.scalars import micros_between
from mempulse.functions.timeparams import ntz, to_datetime

WEEK = timedelta(days=7)
HORIZON = timedelta(hours=72)
EPS_US = 5

TX_COLUMNS = ["txid", "kind", "firstseen", "size", "extra", "priority", "fee", "raw"]


def lastweek(txs: DataFrame, as_of: datetime | str, week: timedelta = WEEK) -> DataFrame:
    """Stored transactions first seen strictly later than ``as_of - week``."""
    start = to_datetime(as_of) - week
    return txs.where(F.col("firstseen") > ntz(start))


def block_gaps(blocks: DataFrame) -> DataFrame:
    """Each block with ``gap_us``, microseconds since the previous announced block.

    Blocks are ordered by ``(firstseen, hash)``; a competing block announced at the same instant
    has gap 0 and the earliest block has none (NULL), as do blocks without a time. The
    previous block is found by a window per calendar day, and a day's first block looks up the
    last block of the latest earlier day in a table of one row per day, so no window ever
    spans all blocks in one task.
    """
    from pyspark.sql import Window

    timed = blocks.where(F.col("firstseen").isNotNull()).select(
        "hash", "firstseen", F.to_date("firstseen").alias("_day")
    )
    in_day = Window.partitionBy("_day").orderBy("firstseen", "hash")
    days = timed.groupBy("_day").agg(F.max("firstseen").alias("_last"))
    # One row per day with blocks: the window over days is as small as the calendar span.
    earlier = days.select(
        "_day", F.lag("_last").over(Window.orderBy("_day")).alias("_prev_day_last")
    )
    prev = timed.select(
        "hash", "firstseen", "_day", F.lag("firstseen").over(in_day).alias("_prev_in_day")
    ).join(F.broadcast(earlier), "_day", "left")
    gap = micros_between(F.coalesce("_prev_in_day", "_prev_day_last"), "firstseen")
    return blocks.join(prev.select("hash", gap.alias("gap_us")), "hash", "left")


def _unlinked(txs: DataFrame, relations: DataFrame) -> DataFrame:
    # A link to any block counts, known or not, so the anti-join uses relations alone. Repeated
    # links collapse map-side first: the distinct is partitioned on txid as the join needs, so
    # a transaction linked millions of times adds one row, not millions, to its join task.
    return txs.join(relations.select("txid").distinct(), "txid", "left_anti")


def mempool(
    txs: DataFrame, relations: DataFrame, as_of: datetime | str, horizon: timedelta = HORIZON
) -> DataFrame:
    """Transactions first seen within ``horizon`` before ``as_of`` and never linked to a block."""
    start = to_datetime(as_of) - horizon
    return _unlinked(txs.where(F.col("firstseen") > ntz(start)), relations).select(*TX_COLUMNS)


def forgotten(
    txs: DataFrame,
    relations: DataFrame,
    as_of: datetime | str,
    week: timedelta = WEEK,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Transactions first seen strictly between ``as_of - week`` and ``as_of - horizon``, unlinked."""
    t = to_datetime(as_of)
    window = (F.col("firstseen") > ntz(t - week)) & (F.col("firstseen") < ntz(t - horizon))
    return _unlinked(txs.where(window), relations).select(*TX_COLUMNS)


def unconfirmed(
    txs: DataFrame,
    relations: DataFrame,
    as_of: datetime | str,
    week: timedelta = WEEK,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """``mempool`` and ``forgotten`` together in one anti-join (the two never overlap)."""
    t = to_datetime(as_of)
    window = (F.col("firstseen") > ntz(t - week)) & (F.col("firstseen") != ntz(t - horizon))
    return _unlinked(txs.where(window), relations).select(*TX_COLUMNS)


def included(
    txs: DataFrame,
    relations: DataFrame,
    blocks: DataFrame,
    as_of: datetime | str,
    week: timedelta = WEEK,
) -> DataFrame:
    """Every link of a last-week transaction to a known block, with its wait ``conf_us``.

    One row per matching relations row: repeated links and transactions in two blocks give
    several rows. ``blocks`` is small (one row per block) and is joined last, so adaptive
    execution turns that join into a broadcast once its real size is known.
    """
    tx = lastweek(txs, as_of, week)
    b = blocks.select(F.col("hash").alias("block"), F.col("firstseen").alias("_block_seen"))
    return (
        tx.join(relations.select("txid", "block"), "txid")
        .join(b, "block")
        .select(*TX_COLUMNS, "block", micros_between("firstseen", "_block_seen").alias("conf_us"))
    )


def unseen(included_rows: DataFrame, eps_us: int = EPS_US) -> DataFrame:
    """Links whose wait is below ``eps_us``: the transaction was not seen before its block."""
    return included_rows.where(F.col("conf_us") < eps_us)


def confirmed(included_rows: DataFrame, eps_us: int = EPS_US) -> DataFrame:
    """Links whose wait is above ``eps_us``: the wait was observed."""
    return included_rows.where(F.col("conf_us") > eps_us)


def wait_states(
    txs: DataFrame,
    relations: DataFrame,
    blocks: DataFrame,
    as_of: datetime | str,
    week: timedelta = WEEK,
    horizon: timedelta = HORIZON,
    eps_us: int = EPS_US,
    keep: tuple[str, ...] = (),
    keep_block: tuple[str, ...] = (),
) -> DataFrame:
    """One narrow table behind every statistic: ``kind, extra, fee, included, conf_us, state, n``.

    Each row stands for ``n`` identical rows: repeated links of a transaction to one block are
    counted into one ``(txid, block, n)`` row with a map-side partial aggregation before any
    join on ``txid``, so a transaction relinked millions of times never gathers its copies in
    one join task. Statistics weight every row by ``n``.

    Last-week transactions are then left-joined once to those links (each annotated with its
    block's time; ``blocks`` is small and joined first). A row per included link (a link to a
    known block) carries ``conf_us`` and state ``unseen`` or ``confirmed``; an unlinked
    transaction gives one row (``n`` = 1) with state ``mempool`` or ``forgotten``. Links to
    unknown blocks, waits that cannot be computed and rows exactly on a bound keep a NULL state.
    Only five narrow columns leave the scan of ``txs`` (never ``raw``), plus any other ``txs``
    columns named in ``keep``, which are carried to the output after ``kind``; ``blocks``
    columns named in ``keep_block`` follow them (NULL where no known block is linked).
    """
    t = to_datetime(as_of)
    base = ["txid", "kind", "firstseen", "extra", "fee"]
    tx = lastweek(txs, t, week).select(*base, *[c for c in keep if c not in base])
    known = blocks.select(
        F.col("hash").alias("block"),
        F.col("firstseen").alias("_block_seen"),
        F.lit(True).alias("_known"),
        *keep_block,
    )
    links = (
        relations.groupBy("txid", "block").agg(F.count(F.lit(1)).alias("_n"))
        .join(known, "block", "left")
        .select("txid", F.lit(True).alias("_linked"), "_known", "_block_seen", "_n", *keep_block)
    )
    joined = tx.join(links, "txid", "left")
    linked = F.col("_linked").isNotNull()
    inc = F.coalesce(F.col("_known"), F.lit(False))
    conf_us = micros_between("firstseen", "_block_seen")
    cut = ntz(t - horizon)
    state = (
        F.when(~linked & (F.col("firstseen") > cut), F.lit("mempool"))
        .when(~linked & (F.col("firstseen") < cut), F.lit("forgotten"))
        .when(inc & (conf_us < eps_us), F.lit("unseen"))
        .when(inc & (conf_us > eps_us), F.lit("confirmed"))
    )
    return joined.select(
        "kind",
        *keep,
        *keep_block,
        "extra",
        "fee",
        inc.alias("included"),
        F.when(inc, conf_us).alias("conf_us"),
        state.alias("state"),
        F.coalesce(F.col("_n"), F.lit(1)).cast("long").alias("n"),
    )


HOUR_US = 3_600_000_000


def backlog_by_hour(
    txs: DataFrame,
    relations: DataFrame,
    blocks: DataFrame,
    as_of: datetime | str,
    week: timedelta = WEEK,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Transactions waiting at each whole hour of the week before ``as_of``, per kind.

    A transaction waits at instant ``h`` when ``firstseen <= h < end``, where ``end`` is the
    earliest of its first known block's time and ``firstseen + horizon`` (after which an unmined
    transaction counts as forgotten). Transactions whose only links name unknown blocks, and
    those whose block came no later than their first sighting, never wait. The marks are
    ``as_of - week`` and every hour after it up to ``as_of``.

    Each transaction becomes a +1 at the first mark at or after ``firstseen`` and a -1 at the
    first mark at or after ``end``; the events are summed per ``(kind, mark)`` map-side, and a
    running sum per kind over its marks gives the counts. Repeated links collapse before the
    join on ``txid``; no step holds more than one kind's marks.
    """
    from pyspark.sql import Window

    t = to_datetime(as_of)
    start = t - week
    n_marks = int((t - start) // timedelta(hours=1))
    known = blocks.select(F.col("hash").alias("block"), F.col("firstseen").alias("_bs"))
    ends = (
        relations.select("txid", "block").distinct()
        .join(known, "block", "left")
        .groupBy("txid").agg(F.min("_bs").alias("_end"))
    )
    tx = txs.where(
        (F.col("firstseen") > ntz(start - horizon)) & (F.col("firstseen") <= ntz(t))
    ).select("txid", "kind", "firstseen")
    # Linked transactions whose blocks are all unknown have a NULL end and are left out.
    linked_unknown = F.col("_linked") & F.col("_end").isNull()
    joined = tx.join(ends.withColumn("_linked", F.lit(True)), "txid", "left").where(
        ~F.coalesce(linked_unknown, F.lit(False))
    )
    cap = F.timestamp_add("HOUR", F.lit(int(horizon / timedelta(hours=1))), F.col("firstseen"))
    stop = F.when(F.col("_end").isNull() | (F.col("_end") > cap), cap).otherwise(F.col("_end"))
    origin = ntz(start)

    def mark(ts):
        us = micros_between(origin, ts)
        return F.greatest(F.lit(0).cast("long"),
                          F.call_function("div", us + F.lit(HOUR_US - 1), F.lit(HOUR_US)))

    rows = joined.where(stop > F.col("firstseen")).select(
        "kind", mark(F.col("firstseen")).alias("_in"), mark(stop).alias("_out")
    )
    events = rows.select("kind", F.explode(F.array(
        F.struct(F.col("_in").alias("k"), F.lit(1).alias("d")),
        F.struct(F.col("_out").alias("k"), F.lit(-1).alias("d")),
    )).alias("e")).select("kind", "e.k", "e.d")
    deltas = events.where(F.col("k") <= n_marks).groupBy("kind", "k").agg(
        F.sum("d").alias("_delta")
    )
    # Every kept transaction enters at a mark up to as_of, so the deltas name every kind.
    grid = deltas.select("kind").distinct().select(
        "kind", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_marks).cast("long"))).alias("k")
    )
    filled = grid.join(
        deltas, grid["kind"].eqNullSafe(deltas["kind"]) & (grid["k"] == deltas["k"]), "left"
    ).select(grid["kind"], grid["k"], F.coalesce("_delta", F.lit(0)).alias("_delta"))
    running = Window.partitionBy("kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        F.timestamp_add("HOUR", F.col("k").cast("int"), origin).alias("hour"),
        "kind",
        F.sum("_delta").over(running).cast("long").alias("waiting"),
    )
