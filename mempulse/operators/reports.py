"""Tables and JSON documents behind the dashboard.

Every input here is per kind (or per kind and bucket), so its size is bounded by the number of
kinds times the bucket count; the global orderings and ``collect_list`` calls below gather at
most a few hundred small rows into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mempulse.functions.scalars import format_wait, kind_label, rows_to_json
from mempulse.functions.timeparams import ntz_text
from mempulse.operators.stats import STATE_NAMES

STATE_LABELS = {
    "forgotten": "Forgotten",
    "mempool": "Unconfirmed",
    "unseen": "Unseen",
    "confirmed": "Confirmed",
}


def every_histogram(stats: DataFrame, histogram: DataFrame) -> DataFrame:
    """Each kind's histogram summary with its buckets attached in bucket order (empty if none)."""
    buckets = histogram.groupBy("kind").agg(
        F.array_sort(
            F.collect_list(F.struct("col", "kind", "count")),
        ).alias("_cells")
    )
    ordered = F.transform(
        F.col("_cells"),
        lambda c: F.struct(c["kind"].alias("kind"), c["col"].alias("col"), c["count"].alias("count")),
    )
    empty = F.array().cast("array<struct<kind:string,col:int,count:bigint>>")
    return (
        stats.where(F.col("kind").isNotNull())
        .join(buckets, "kind", "left")
        .select(
            "kind", "max", "leftout", "intail", "rightout",
            F.coalesce(ordered, empty).alias("histogram_data"),
        )
    )


def avg_conf_time_json(conf_time: DataFrame) -> DataFrame:
    """One row ``value``: the mean-wait rows as a JSON array of objects, NULLs kept."""
    return conf_time.agg(rows_to_json(F.struct("kind", "avg", "confirmed")).alias("value"))


def conf_rates_json(rates: DataFrame) -> DataFrame:
    """One row ``value``: the state-count rows as a JSON array of objects, split rows kept apart."""
    return rates.agg(
        rows_to_json(F.struct("kind", *STATE_NAMES)).alias("value")
    )


def every_histogram_json(hist: DataFrame) -> DataFrame:
    """One row ``value``: a JSON object keyed by kind whose values are the histogram summaries."""
    entry = F.struct(
        F.col("kind").alias("key"),
        F.struct("kind", "max", "leftout", "intail", "rightout", "histogram_data").alias("value"),
    )
    doc = F.map_from_entries(F.collect_list(entry))
    return hist.agg(
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("value")
    )


def snapshot_rows(
    conf_time_doc: DataFrame, rates_doc: DataFrame, histogram_doc: DataFrame, as_of: datetime | str
) -> DataFrame:
    """The four published rows ``(key, value)``: three documents and the ``latest`` stamp."""
    def keyed(doc: DataFrame, key: str) -> DataFrame:
        return doc.select(F.lit(key).alias("key"), F.col("value"))

    latest = conf_time_doc.sparkSession.range(1).select(
        F.lit("latest").alias("key"), F.lit(ntz_text(as_of)).alias("value")
    )
    return (
        keyed(conf_time_doc, "avg_conf_time")
        .unionByName(keyed(rates_doc, "conf_rates"))
        .unionByName(keyed(histogram_doc, "every_histogram"))
        .unionByName(latest)
    )


def state_shares(counts: DataFrame) -> DataFrame:
    """Per kind, each non-zero state's count and percentage of the kind's total, plus a total row.

    Percentages are computed in integer hundredths, rounding halves up (3.125 gives 3.13).
    """
    c = counts.where(F.col("kind").isNotNull())
    total = sum((F.col(s) for s in STATE_NAMES), F.lit(0))
    cells = [
        F.struct(F.lit(s).alias("bucket"), F.lit(STATE_LABELS[s]).alias("label"),
                 F.col(s).cast("long").alias("num"))
        for s in STATE_NAMES
    ] + [F.struct(F.lit("total").alias("bucket"), F.lit("Total").alias("label"),
                  total.cast("long").alias("num"))]
    rows = c.select("kind", total.cast("long").alias("_total"), F.explode(F.array(*cells)).alias("r"))
    rows = rows.where(F.col("r.num") >= 1)
    hundredths = F.call_function(
        "div", F.col("r.num") * 20000 + F.col("_total"), F.col("_total") * 2
    )
    return rows.select(
        "kind", "r.bucket", "r.label", "r.num", (hundredths / F.lit(100.0)).alias("pct")
    )


def wait_time_ranking(conf_time: DataFrame) -> DataFrame:
    """The wait cards: kinds with a positive mean wait, most links first, with display text.

    Bounded by the number of kinds, so the global ordering is a handful of rows.
    """
    w = Window.orderBy(F.col("confirmed").desc(), F.col("kind").asc_nulls_last())
    return conf_time.where(F.col("avg") > 0).select(
        F.row_number().over(w).cast("int").alias("pos"),
        "kind",
        kind_label("kind").alias("label"),
        format_wait("avg").alias("wait"),
        "confirmed",
    )
