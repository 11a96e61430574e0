"""Reporting jobs over a stored ledger: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet``. ``as_of`` is the reporting instant; the
default is the cut of the sample ledger these jobs ship with, and callers pass their own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mempulse.functions.timeparams import to_datetime
from mempulse.operators import fees, quality, reports, states, stats, waits
from mempulse.session import fresh_dir
from mempulse.sources.tables import Ledger, read_ledger, scan_ledger

LEDGER_AS_OF = datetime(2026, 6, 11)


class Report:
    """The statistics of one ledger at one instant, sharing one wait-state table."""

    def __init__(self, ledger: Ledger, as_of: datetime | str = LEDGER_AS_OF,
                 n_buckets: int = stats.N_BUCKETS):
        self.ledger = ledger
        self.as_of = as_of
        self.n_buckets = n_buckets
        recent = ledger.txs_since(to_datetime(as_of) - states.WEEK)
        self.states = states.wait_states(recent, ledger.relations, ledger.blocks, as_of)
        self.totals = stats.kind_totals(self.states)
        self.kinds = stats.distinct_kinds(ledger.txs)

    def persist(self) -> "Report":
        """Keep the wait-state table and the per-kind totals for several outputs.

        Several documents read them; without this, column pruning gives each document's plan
        its own copy of the ``txs``/``relations`` join and shuffle. The state table is narrow
        (kind, fee flags, wait, state) and spills to disk if memory is short.
        """
        self.states = self.states.persist(StorageLevel.MEMORY_AND_DISK)
        self.totals = self.totals.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.totals.unpersist()
        self.states.unpersist()

    def included(self) -> DataFrame:
        lg = self.ledger
        return states.included(lg.txs, lg.relations, lg.blocks, self.as_of)

    def avg_conf_time(self) -> DataFrame:
        return stats.avg_conf_time(self.totals)

    def avg_fee(self) -> DataFrame:
        return stats.avg_fee(self.totals)

    def summary(self) -> DataFrame:
        return stats.summary(self.avg_conf_time(), self.avg_fee())

    def state_counts(self) -> DataFrame:
        return stats.state_counts(self.totals)

    def conf_rates(self) -> DataFrame:
        return stats.conf_rates(self.totals)

    def max_conftime(self) -> DataFrame:
        return stats.max_conftime(self.kinds, self.totals)

    def conf_time_histogram(self) -> DataFrame:
        return stats.conf_time_histogram(self.states, self.totals, self.n_buckets)

    def conf_time_stats(self) -> DataFrame:
        return stats.conf_time_stats(self.kinds, self.totals)

    def every_histogram(self) -> DataFrame:
        return reports.every_histogram(self.conf_time_stats(), self.conf_time_histogram())

    def snapshot(self) -> DataFrame:
        """The four published ``(key, value)`` rows, planned as one query."""
        return reports.snapshot_rows(
            reports.avg_conf_time_json(self.avg_conf_time()),
            reports.conf_rates_json(self.conf_rates()),
            reports.every_histogram_json(self.every_histogram()),
            self.as_of,
        )


def _report(spark: SparkSession, root: str, as_of: datetime | str) -> Report:
    return Report(read_ledger(spark, root), as_of)


def scan_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the five ledger tables, read with their fixed schemas."""
    return scan_ledger(read_ledger(spark, root))


def lastweek_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Stored transactions first seen within the 7 days before ``as_of``."""
    return states.lastweek(read_ledger(spark, root).txs, as_of)


def mempool_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Transactions still waiting: seen within 72 hours, never linked to a block."""
    lg = read_ledger(spark, root)
    return states.mempool(lg.txs, lg.relations, as_of)


def forgotten_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Transactions presumed dropped: seen 7 days to 72 hours ago, never linked to a block."""
    lg = read_ledger(spark, root)
    return states.forgotten(lg.txs, lg.relations, as_of)


def unconfirmed_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mempool and forgotten transactions together."""
    lg = read_ledger(spark, root)
    return states.unconfirmed(lg.txs, lg.relations, as_of)


def included_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Every link of a last-week transaction to a known block, with its wait in microseconds."""
    return _report(spark, root, as_of).included()


def unseen_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Included links with a wait below 5 microseconds (not seen before the block)."""
    return states.unseen(_report(spark, root, as_of).included())


def confirmed_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Included links with a wait above 5 microseconds."""
    return states.confirmed(_report(spark, root, as_of).included())


def distinct_kinds_job(spark: SparkSession, root: str) -> DataFrame:
    """Kinds present anywhere in the stored transactions."""
    return stats.distinct_kinds(read_ledger(spark, root).txs)


def avg_conf_time_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mean wait in seconds and number of links per kind over the last week."""
    return _report(spark, root, as_of).avg_conf_time()


def avg_fee_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mean fee per kind over last-week links whose fee lookup succeeded."""
    return _report(spark, root, as_of).avg_fee()


def summary_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mean wait and mean fee per kind side by side."""
    return _report(spark, root, as_of).summary()


def state_counts_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Forgotten, waiting, unseen and confirmed counts per kind, zero-filled."""
    return _report(spark, root, as_of).state_counts()


def conf_rates_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Published state counts per kind, split as chained full joins on the confirmed kind split them."""
    return _report(spark, root, as_of).conf_rates()


def max_conftime_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Longest wait in seconds per kind."""
    return _report(spark, root, as_of).max_conftime()


def conf_time_histogram_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Confirmed waits per kind counted in 50 equal buckets."""
    return _report(spark, root, as_of).conf_time_histogram()


def conf_time_stats_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Per kind: longest wait, unseen count, count beyond the maximum, unconfirmed count."""
    return _report(spark, root, as_of).conf_time_stats()


def order_histogram_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Histogram rows in display order with their position."""
    return stats.order_histogram(_report(spark, root, as_of).conf_time_histogram())


def every_histogram_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Histogram summaries with their ordered buckets, one row per kind."""
    return _report(spark, root, as_of).every_histogram()


def avg_conf_time_json_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """The published mean-wait document."""
    return reports.avg_conf_time_json(_report(spark, root, as_of).avg_conf_time())


def conf_rates_json_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """The published state-count document."""
    return reports.conf_rates_json(_report(spark, root, as_of).conf_rates())


def every_histogram_json_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """The published histogram document keyed by kind."""
    return reports.every_histogram_json(_report(spark, root, as_of).every_histogram())


def state_shares_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Per kind, each state's count and share of the kind's total, plus a total row."""
    return reports.state_shares(_report(spark, root, as_of).state_counts())


def wait_time_ranking_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """The wait cards: kinds with a positive mean wait, most links first, with display text."""
    return reports.wait_time_ranking(_report(spark, root, as_of).avg_conf_time())


def conf_rates_by_day_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """State counts per kind for each day of first sighting in the last week."""
    lg = read_ledger(spark, root)
    st = states.wait_states(lg.txs, lg.relations, lg.blocks, as_of, keep=("firstseen",))
    return stats.conf_rates_by_day(st)


def fee_rate_waits_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mean wait per kind and fee-rate band (satoshis per byte) over the last week's links."""
    lg = read_ledger(spark, root)
    st = states.wait_states(lg.txs, lg.relations, lg.blocks, as_of, keep=("size",))
    return stats.fee_rate_waits(st)


def kind_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions whose stored kind disagrees with their output class counts."""
    lg = read_ledger(spark, root)
    return quality.kind_mismatch(lg.txs, lg.tx_features)


def wait_by_block_gap_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mean wait per kind against the gap since the block announced before the link's block."""
    lg = read_ledger(spark, root)
    blocks = states.block_gaps(lg.blocks)
    st = states.wait_states(lg.txs, lg.relations, blocks, as_of, keep_block=("gap_us",))
    return stats.wait_by_block_gap(st)


def fee_rate_by_day_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mean offered fee rate and mean wait per kind for each day of first sighting."""
    lg = read_ledger(spark, root)
    st = states.wait_states(lg.txs, lg.relations, lg.blocks, as_of, keep=("firstseen", "size"))
    return stats.fee_rate_by_day(st)


def backlog_by_hour_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Transactions waiting per kind at each whole hour of the week before ``as_of``."""
    lg = read_ledger(spark, root)
    return states.backlog_by_hour(lg.txs, lg.relations, lg.blocks, as_of)


def block_contents_job(spark: SparkSession, root: str) -> DataFrame:
    """Per stored block: linked transactions, links, bytes, known fees and mean wait."""
    lg = read_ledger(spark, root)
    return stats.block_contents(lg.txs, lg.relations, lg.blocks)


def audit_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored ledger that break its rules, counted per table and rule.

    The keys of those rows are written to a findings table; the ledger itself is only read.
    """
    lg = read_ledger(spark, root)
    path = f"{fresh_dir(spark, 'audit')}/findings"
    findings = quality.ledger_findings(lg)
    findings.write.parquet(path)
    return quality.audit_summary(lg, spark.read.schema(findings.schema).parquet(path))


def competing_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored blocks that contain the same transactions."""
    lg = read_ledger(spark, root)
    return quality.competing_blocks(lg.relations, lg.blocks)


def fee_rate_percentiles_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Fee rates at chosen percentiles of the week's confirmed links, per kind."""
    lg = read_ledger(spark, root)
    st = states.wait_states(lg.txs, lg.relations, lg.blocks, as_of, keep=("size",))
    return fees.fee_rate_percentiles(st)


def mempool_queue_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """For every waiting transaction, the transactions and bytes that offer a better fee rate."""
    lg = read_ledger(spark, root)
    return fees.mempool_queue(states.mempool(lg.txs, lg.relations, as_of))


def fee_estimates_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """For each target time, the lowest fee rate at which enough transactions were mined in time."""
    lg = read_ledger(spark, root)
    found = waits.first_waits(lg.txs, lg.relations, lg.blocks, as_of, "extra", "fee", "size")
    return fees.fee_estimates(found, as_of)


def wait_survival_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Per kind, the share of transactions still waiting after each hour."""
    lg = read_ledger(spark, root)
    return waits.wait_survival(waits.first_waits(lg.txs, lg.relations, lg.blocks, as_of, "kind"), as_of)
