"""Per-kind statistics of confirmation waits, fees and states.

All statistics start from :func:`mempulse.operators.states.wait_states`, one narrow row per
distinct link (standing for its ``n`` copies) or unlinked transaction. :func:`kind_totals` folds
it into one row per kind with a single partial/final aggregation, so the seven-odd kinds never
concentrate raw rows in one task however skewed they are. The per-kind results are bounded by the number of kinds; joining them
back (for the histogram) is a broadcast of at most a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mempulse.functions.scalars import kind_order, micros_between, micros_to_seconds, wait_bucket

N_BUCKETS = 50

STATE_NAMES = ("forgotten", "mempool", "unseen", "confirmed")


def _weighted(cond: Column) -> Column:
    """Number of state rows meeting ``cond``, each row counting as its ``n`` copies."""
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def _weighted_us(us: Column) -> Column:
    """Exact total of ``us`` over the copies; a bigint sum of week-long waits overflows after
    ~15 million links, so the products and the sum are decimals."""
    return F.sum(us.cast("decimal(20,0)") * F.col("n").cast("decimal(18,0)"))


def kind_totals(states: DataFrame) -> DataFrame:
    """Counts, exact wait sum and longest wait per kind (NULL kind as its own group)."""
    st = F.col("state")
    inc = F.col("included")
    looked_up = inc & F.coalesce(F.col("extra"), F.lit(False))
    fee_ok = looked_up & F.col("fee").isNotNull()
    return states.groupBy("kind").agg(
        _weighted(inc).alias("n_included"),
        _weighted(F.col("conf_us").isNotNull()).alias("n_waits"),
        _weighted(looked_up).alias("n_looked_up"),
        _weighted_us(F.col("conf_us")).alias("sum_us"),
        F.max("conf_us").alias("max_us"),
        (F.sum(F.when(fee_ok, F.col("fee").cast("double") * F.col("n")))
         / F.sum(F.when(fee_ok, F.col("n")))).alias("avg_fee"),
        *[_weighted(st == s).alias(s) for s in STATE_NAMES],
    )


def avg_conf_time(totals: DataFrame) -> DataFrame:
    """Mean wait in seconds and number of included links per kind.

    Zero and negative waits, repeated links and links of a transaction in two blocks all count;
    ``confirmed`` is the number of included links, not only confirmed ones.
    """
    return totals.where(F.col("n_included") > 0).select(
        "kind",
        (F.col("sum_us").cast("double") / F.col("n_waits") / F.lit(1_000_000.0)).alias("avg"),
        F.col("n_included").alias("confirmed"),
    )


def avg_fee(totals: DataFrame) -> DataFrame:
    """Mean fee in satoshis over included links whose fee lookup succeeded (``extra`` true)."""
    return totals.where(F.col("n_looked_up") > 0).select("kind", F.col("avg_fee").alias("avg"))


def summary(conf_time: DataFrame, fee: DataFrame) -> DataFrame:
    """Mean wait and mean fee side by side: a full join on plain equality, so NULL kinds stay apart."""
    a = conf_time.select(F.col("kind").alias("_ka"), F.col("avg").alias("conf_time"))
    b = fee.select(F.col("kind").alias("_kb"), F.col("avg").alias("fee"))
    return a.join(b, F.col("_ka") == F.col("_kb"), "full").select(
        F.coalesce("_ka", "_kb").alias("kind"), "conf_time", "fee"
    )


def state_counts_and_wait(states: DataFrame, *by: str) -> DataFrame:
    """State counts and mean wait in seconds per group of ``by``; groups without any state are left out."""
    waited = F.col("conf_us").isNotNull()
    counted = states.groupBy(*by).agg(
        *[_weighted(F.col("state") == s).alias(s) for s in STATE_NAMES],
        (_weighted_us(F.col("conf_us")).cast("double") / _weighted(waited) / 1_000_000.0).alias("avg_wait"),
    )
    return counted.where(F.greatest(*STATE_NAMES) > 0)


def state_counts(totals: DataFrame) -> DataFrame:
    """One zero-filled row per kind with at least one forgotten, waiting, unseen or confirmed row."""
    any_state = F.greatest(*[F.col(s) for s in STATE_NAMES]) > 0
    return totals.where(any_state).select("kind", *STATE_NAMES)


def conf_rates(totals: DataFrame) -> DataFrame:
    """Published state counts with the split rows of chained full joins on the confirmed kind.

    Joining the four per-state counts in a chain, each on the confirmed side's kind, merges a
    kind into one row only when it has confirmed rows; otherwise each of its states (and every
    state of the NULL kind) stands alone with one non-NULL count. The same rows are produced
    here by one ``explode`` over the per-kind counts, with no joins.
    """
    def count_or_null(name: str) -> object:
        return F.when(F.col(name) > 0, F.col(name))

    merged = F.struct(
        F.col("kind"), *[count_or_null(s).cast("long").alias(s) for s in STATE_NAMES]
    )
    singles = [
        F.when(
            F.col(s) > 0,
            F.struct(
                F.col("kind"),
                *[(F.col(o) if o == s else F.lit(None)).cast("long").alias(o) for o in STATE_NAMES],
            ),
        )
        for s in STATE_NAMES
    ]
    rows = F.when(
        F.col("kind").isNotNull() & (F.col("confirmed") > 0), F.array(merged)
    ).otherwise(F.filter(F.array(*singles), lambda r: r.isNotNull()))
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def distinct_kinds(txs: DataFrame) -> DataFrame:
    """The kinds present anywhere in ``txs`` (no time window), NULL included, as stored."""
    return txs.select("kind").distinct()


def max_conftime(kinds: DataFrame, totals: DataFrame) -> DataFrame:
    """Longest wait in seconds per non-NULL kind of ``kinds``; NULL when it has no included link."""
    k = kinds.where(F.col("kind").isNotNull())
    return k.join(F.broadcast(totals.select("kind", "max_us")), "kind", "left").select(
        "kind", micros_to_seconds("max_us").alias("max")
    )


def conf_time_histogram(states: DataFrame, totals: DataFrame, n: int = N_BUCKETS) -> DataFrame:
    """Confirmed waits per kind in ``n`` equal buckets over ``[0, max)``; the maximum is bucket n+1.

    Empty buckets give no row; a kind's counts sum to its confirmed count.
    """
    maxes = totals.where(F.col("kind").isNotNull() & F.col("max_us").isNotNull()).select(
        "kind", "max_us"
    )
    conf = states.where(F.col("state") == "confirmed").select("kind", "conf_us", "n")
    # The per-kind maxima are bounded by the number of kinds: a safe broadcast.
    return (
        conf.join(F.broadcast(maxes), "kind")
        .groupBy("kind", wait_bucket("conf_us", "max_us", n).alias("col"))
        .agg(F.sum("n").alias("count"))
    )


def conf_time_stats(kinds: DataFrame, totals: DataFrame) -> DataFrame:
    """Per non-NULL kind of ``kinds``: what the histogram leaves out.

    ``max`` as in :func:`max_conftime`; ``leftout`` the unseen links; ``intail`` the confirmed
    links above the kind's longest wait, which is none by definition; ``rightout`` the
    unconfirmed transactions (mempool plus forgotten). Counts are 0, never NULL.
    """
    t = totals.where(F.col("kind").isNotNull()).select(
        "kind",
        "max_us",
        F.col("unseen").alias("leftout"),
        (F.col("mempool") + F.col("forgotten")).alias("rightout"),
    )
    return (
        kinds.where(F.col("kind").isNotNull())
        .join(F.broadcast(t), "kind", "left")
        .select(
            "kind",
            micros_to_seconds("max_us").alias("max"),
            F.coalesce("leftout", F.lit(0)).cast("long").alias("leftout"),
            F.lit(0).cast("long").alias("intail"),
            F.coalesce("rightout", F.lit(0)).cast("long").alias("rightout"),
        )
    )


def order_histogram(histogram: DataFrame) -> DataFrame:
    """Histogram rows in display order (declared kind order, then bucket) with a 1-based ``pos``.

    The histogram holds at most ``kinds x (n + 1)`` rows, so one ordered window over it is small.
    """
    from pyspark.sql import Window

    w = Window.orderBy(kind_order("kind"), F.col("kind"), F.col("col"))
    return histogram.select(
        F.row_number().over(w).cast("int").alias("pos"), "kind", "col", "count"
    )


def conf_rates_by_day(states: DataFrame) -> DataFrame:
    """State counts per kind for each day of first sighting: the weekly snapshot as a trend.

    ``states`` is :func:`mempulse.operators.states.wait_states` kept with ``firstseen``. Each
    transaction (or link) is counted under the calendar day it was first seen, with its state at
    the reporting instant, so a day's row shows how that day's cohort has fared. Groups are
    ``(day, kind)``, combined map-side, and only groups with some state are kept.
    """
    st = F.col("state")
    counts = states.groupBy(F.to_date("firstseen").alias("day"), "kind").agg(
        *[_weighted(st == s).alias(s) for s in STATE_NAMES]
    )
    return counts.where(F.greatest(*[F.col(s) for s in STATE_NAMES]) > 0)


def _bands(value: Column, edges: tuple[float, ...]) -> tuple[Column, Column]:
    """Lower and upper edge of the band ``[edge_i, edge_i+1)`` holding ``value``: 0 below the
    first edge, NULL above the last (upper) and for negative or NULL values (both)."""
    lows = (0.0, *edges)
    floor = F.lit(None).cast("double")
    ceil = F.lit(None).cast("double")
    for i, low in enumerate(lows):
        top = lows[i + 1] if i + 1 < len(lows) else None
        inside = value >= low
        floor = F.when(inside, F.lit(low)).otherwise(floor)
        ceil = F.when(inside, F.lit(top).cast("double")).otherwise(ceil)
    return floor, ceil


# Fee-rate band edges in satoshis per byte: a band runs from one edge up to the next.
FEE_RATE_EDGES = (1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0)


def fee_rate_waits(states: DataFrame, edges: tuple[float, ...] = FEE_RATE_EDGES) -> DataFrame:
    """Mean wait per kind and fee-rate band over included links whose fee lookup succeeded.

    ``states`` is :func:`mempulse.operators.states.wait_states` kept with ``size``. The rate is
    ``fee / size`` in satoshis per byte; a link falls in the band ``[band_floor, band_ceil)``
    (``band_ceil`` NULL for the top band, ``band_floor`` 0 below the first edge). Links with a
    negative rate or without a positive size form the band with NULL bounds rather than being
    dropped. The mean wait is exact (a decimal sum of microseconds) over all included links,
    zero and negative waits included, as in the mean-wait statistic.
    """
    rate = F.when(F.col("size") > 0, F.col("fee").cast("double") / F.col("size"))
    floor, ceil = _bands(rate, edges)
    rows = states.where(
        F.col("included") & F.coalesce(F.col("extra"), F.lit(False)) & F.col("conf_us").isNotNull()
    ).select("kind", floor.alias("band_floor"), ceil.alias("band_ceil"), rate.alias("_rate"),
             "conf_us", "n")
    return rows.groupBy("kind", "band_floor", "band_ceil").agg(
        F.sum("n").alias("links"),
        (_weighted_us(F.col("conf_us")).cast("double") / F.sum("n")
         / F.lit(1_000_000.0)).alias("avg_wait"),
        (F.sum(F.col("_rate") * F.col("n"))
         / F.sum(F.when(F.col("_rate").isNotNull(), F.col("n")))).alias("avg_rate"),
    )


# Block gap band edges in minutes: a band runs from one edge up to the next.
GAP_EDGES_MIN = (1.0, 2.0, 5.0, 10.0, 20.0, 40.0)


def wait_by_block_gap(states: DataFrame, edges_min: tuple[float, ...] = GAP_EDGES_MIN) -> DataFrame:
    """Mean wait per kind and band of the gap between a link's block and the block before it.

    ``states`` is :func:`mempulse.operators.states.wait_states` over blocks carrying ``gap_us``
    (:func:`mempulse.operators.states.block_gaps`), kept with ``keep_block=("gap_us",)``. Every
    included link counts, zero and negative waits too, weighted by its copies; links to the
    earliest block (no gap) form the band with NULL bounds. A long wait in a short-gap band
    points at a low fee rather than a slow block.
    """
    minutes = F.col("gap_us").cast("double") / F.lit(60_000_000.0)
    floor, ceil = _bands(minutes, edges_min)
    rows = states.where(F.col("included") & F.col("conf_us").isNotNull()).select(
        "kind", floor.alias("gap_floor_min"), ceil.alias("gap_ceil_min"), "conf_us", "gap_us", "n"
    )
    return rows.groupBy("kind", "gap_floor_min", "gap_ceil_min").agg(
        F.sum("n").alias("links"),
        (_weighted_us(F.col("conf_us")).cast("double") / F.sum("n")
         / F.lit(1_000_000.0)).alias("avg_wait"),
        (_weighted_us(F.col("gap_us")).cast("double")
         / F.sum(F.when(F.col("gap_us").isNotNull(), F.col("n")))
         / F.lit(1_000_000.0)).alias("avg_gap"),
    )


def fee_rate_by_day(states: DataFrame) -> DataFrame:
    """Mean offered fee rate and mean wait per day of first sighting and kind.

    ``states`` is :func:`mempulse.operators.states.wait_states` kept with ``firstseen`` and
    ``size``. Over included links whose fee lookup succeeded and whose size is positive, each
    weighted by its copies: ``links``, ``avg_rate`` in satoshis per byte and the exact
    ``avg_wait`` in seconds. Read beside the day's waiting counts, it shows whether the fees
    offered follow the backlog.
    """
    ok = (F.col("included") & F.coalesce(F.col("extra"), F.lit(False))
          & (F.col("size") > 0) & F.col("fee").isNotNull() & F.col("conf_us").isNotNull())
    rate = F.col("fee").cast("double") / F.col("size")
    rows = states.where(ok).select(
        F.to_date("firstseen").alias("day"), "kind", rate.alias("_rate"), "conf_us", "n"
    )
    return rows.groupBy("day", "kind").agg(
        F.sum("n").alias("links"),
        (F.sum(F.col("_rate") * F.col("n")) / F.sum("n")).alias("avg_rate"),
        (_weighted_us(F.col("conf_us")).cast("double") / F.sum("n")
         / F.lit(1_000_000.0)).alias("avg_wait"),
    )


def block_contents(txs: DataFrame, relations: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per stored block: what was seen inside it and how long it had waited.

    ``links`` counts every relations row naming the block (repeats included); ``txs`` the
    distinct stored transactions linked to it, with their total ``bytes``, the total ``fees`` of
    those whose fee lookup succeeded, and ``avg_wait`` in seconds from first sighting to the
    block (exact; zero and negative waits included). A block without links has zero counts and
    NULL sums. Links are grouped map-side by block and by ``(txid, block)`` before any join, so a
    crowded block or a relinked transaction is combined before the shuffle.
    """
    links = relations.groupBy("block").agg(F.count(F.lit(1)).alias("links"))
    pairs = relations.select("txid", "block").distinct()
    b = blocks.select(F.col("hash").alias("block"), F.col("firstseen").alias("_bs"))
    per_tx = (
        pairs.join(txs.select("txid", "firstseen", "size", "fee", "extra"), "txid")
        .join(b, "block")
        .select("block", "size", F.when(F.col("extra"), F.col("fee")).alias("_fee"),
                micros_between("firstseen", "_bs").alias("_wait"))
    )
    inside = per_tx.groupBy("block").agg(
        F.count(F.lit(1)).alias("txs"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum("_fee").alias("fees"),
        (F.sum(F.col("_wait").cast("decimal(38,0)")).cast("double") / F.count("_wait")
         / F.lit(1_000_000.0)).alias("avg_wait"),
    )
    return (
        blocks.select("hash", "firstseen")
        .join(links.withColumnRenamed("block", "hash"), "hash", "left")
        .join(inside.withColumnRenamed("block", "hash"), "hash", "left")
        .select(
            "hash", "firstseen",
            F.coalesce("txs", F.lit(0)).cast("long").alias("txs"),
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
            "bytes", "fees", "avg_wait",
        )
    )
