"""The ledger's SQL surface: its views and functions, for ad-hoc queries with ``spark.sql``.

:func:`register_views` names the ledger tables and the state and statistics views at one
reporting instant; :func:`register_functions` adds four SQL functions over those views:

* ``kind(txid)`` - the kind implied by a transaction's output class counts;
* ``max_conftime(kind)`` - the longest wait of a kind in seconds;
* ``conf_time_histogram(kind)`` - a table of ``(kind, col, count)`` histogram buckets;
* ``conf_time_stats(kind)`` - a one-row table of ``(kind, max, leftout, intail, rightout)``.

Views are the DataFrame operators themselves, so ``SELECT * FROM summary`` runs the same plan as
the summary job. The functions are SQL bodies, inlined by the optimizer into the calling query
(``kind`` becomes a join to ``tx_features``, not a lookup per row).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mempulse.operators import states, stats
from mempulse.plans.reporting import LEDGER_AS_OF, Report
from mempulse.schemas import LEDGER
from mempulse.sources.tables import Ledger, read_ledger

VIEWS = (
    "lastweek", "mempool", "forgotten", "included", "unseen", "confirmed",
    "avg_conf_time", "avg_fee", "summary", "conf_rates",
)


def register_views(
    spark: SparkSession, ledger: Ledger, as_of: datetime | str = LEDGER_AS_OF
) -> list[str]:
    """Register the five ledger tables and the ten state and statistics views as temp views.

    Returns the registered names. Views are lazy: nothing runs until a query reads them.
    """
    report = Report(ledger, as_of)
    lg = ledger
    inc = report.included()
    frames: dict[str, DataFrame] = {name: getattr(lg, name) for name in LEDGER}
    frames.update(
        lastweek=states.lastweek(lg.txs, as_of),
        mempool=states.mempool(lg.txs, lg.relations, as_of),
        forgotten=states.forgotten(lg.txs, lg.relations, as_of),
        included=inc,
        unseen=states.unseen(inc),
        confirmed=states.confirmed(inc),
        avg_conf_time=report.avg_conf_time(),
        avg_fee=report.avg_fee(),
        summary=report.summary(),
        conf_rates=report.conf_rates(),
    )
    report.conf_time_stats().createOrReplaceTempView("kind_statistics")
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


# Kind precedence of the output class counts: the first class with a positive count wins,
# and a transaction with none of them (or no counts row) is pubkeyhash.
_KIND_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION kind(tx BINARY) RETURNS STRING
RETURN coalesce(
  (SELECT max(CASE WHEN nonstandard > 0 THEN 'nonstandard'
                   WHEN nulldata > 0 THEN 'nulldata'
                   WHEN multisig > 0 THEN 'multisig'
                   WHEN scripthash > 0 THEN 'scripthash'
                   WHEN pubkey > 0 THEN 'pubkey' END)
     FROM tx_features WHERE tx_features.txid = tx),
  'pubkeyhash')
"""

_MAX_CONFTIME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION max_conftime(k STRING) RETURNS DOUBLE
RETURN (SELECT max(s.max) FROM kind_statistics s WHERE s.kind = k)
"""

# Buckets are the integer form of an equal-width bucket over [0, max): the maximum itself
# lands in bucket n + 1.
_HISTOGRAM_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION conf_time_histogram(k STRING, n INT DEFAULT {n})
RETURNS TABLE (kind STRING, col INT, count BIGINT)
RETURN
  SELECT c.kind, CAST(div(c.conf_us * CAST(n AS BIGINT), m.max_us) + 1 AS INT) AS col,
         count(*) AS count
  FROM confirmed c
  JOIN (SELECT kind, max(conf_us) AS max_us FROM included WHERE kind = k GROUP BY kind) m
    ON m.kind = c.kind
  WHERE c.kind = k
  GROUP BY 1, 2
"""

_STATS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION conf_time_stats(k STRING)
RETURNS TABLE (kind STRING, max DOUBLE, leftout BIGINT, intail BIGINT, rightout BIGINT)
RETURN
  SELECT b.kind, s.max, coalesce(s.leftout, 0), coalesce(s.intail, 0), coalesce(s.rightout, 0)
  FROM (SELECT k AS kind) b LEFT JOIN kind_statistics s ON s.kind = b.kind
"""


_SUMMARY_OF_KIND = """
SELECT s.*, max_conftime(:k) AS max_conftime,
       coalesce(h.buckets, 0) AS buckets, coalesce(h.counted, 0) AS counted
FROM conf_time_stats(:k) s
CROSS JOIN (SELECT count(*) AS buckets, sum(count) AS counted FROM conf_time_histogram(:k)) h
"""


def register_functions(spark: SparkSession, n_buckets: int = stats.N_BUCKETS) -> list[str]:
    """Define ``kind``, ``max_conftime``, ``conf_time_histogram`` and ``conf_time_stats``.

    The bodies name the views of :func:`register_views`, which must be registered first; they
    read whichever ledger and instant those views were last registered with.
    """
    for text in (
        _KIND_FUNCTION,
        _MAX_CONFTIME_FUNCTION,
        _HISTOGRAM_FUNCTION.format(n=int(n_buckets)),
        _STATS_FUNCTION,
    ):
        spark.sql(text)
    return ["kind", "max_conftime", "conf_time_histogram", "conf_time_stats"]


def register_views_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Register the views over the ledger at ``root`` and count each view's rows through SQL."""
    names = register_views(spark, read_ledger(spark, root), as_of)
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in names
    )
    return spark.sql(counts)


def register_functions_job(spark: SparkSession, root: str, as_of=LEDGER_AS_OF) -> DataFrame:
    """Call the SQL functions for every stored kind: the histogram summary of each, as SQL gives it.

    One row per non-NULL kind of ``txs`` with its ``conf_time_stats`` and ``max_conftime``,
    plus the number of histogram rows and counted links from ``conf_time_histogram``.
    """
    ledger = read_ledger(spark, root)
    register_views(spark, ledger, as_of)
    register_functions(spark)
    kinds = [r.kind for r in stats.distinct_kinds(ledger.txs).where("kind IS NOT NULL").collect()]
    # The functions take one kind each, and the ledger admits only the few declared ones.
    found = [spark.sql(_SUMMARY_OF_KIND, args={"k": k}) for k in sorted(kinds)]
    return reduce(DataFrame.union, found or [spark.sql(_SUMMARY_OF_KIND, args={"k": ""}).limit(0)])
