"""Jobs over the ledger with all landed feeds merged into it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.operators import forecast
from mempulse.operators.history import state_history
from mempulse.plans.ingest import ingest, ledger_store, read_feeds, stored_ledger
from mempulse.plans.publish import FEEDS_AS_OF
from mempulse.session import fresh_dir
from mempulse.sources.tables import Ledger, read_ledger

MIDNIGHTS = tuple(datetime(2026, 6, 8) + timedelta(days=n) for n in range(21))


def merged_ledger(spark: SparkSession, root: str) -> Ledger:
    """The ledger under ``root`` with its landed feeds merged, in a new store."""
    store = ledger_store(spark, fresh_dir(spark, "ledger"), root)
    ingest(store, read_feeds(spark, root), "landed")
    return stored_ledger(store)


def replay_history_job(
    spark: SparkSession, root: str, times: Iterable[datetime | str] = MIDNIGHTS
) -> DataFrame:
    """The dashboard's state counts and mean waits at past instants, which refreshes overwrite."""
    lg = merged_ledger(spark, root)
    return state_history(lg.txs, lg.relations, lg.blocks, times)


def predict_confirmation_job(spark: SparkSession, root: str, seen_until=FEEDS_AS_OF) -> DataFrame:
    """For newly sighted transactions, the forecast of being mined within an hour and the outcome.

    The model learns from the ledger as stored before the feeds landed. It is saved, and scores
    from its saved form, as later runs would.
    """
    old = read_ledger(spark, root)
    watched_until = old.blocks.agg(F.max("firstseen")).first()[0]
    offered = old.txs.where("extra")
    model = forecast.fit_forecast(forecast.mined_in_time(offered, old.relations, old.blocks, watched_until))
    path = f"{fresh_dir(spark, 'forecast')}/model"
    model.save(path)

    lg = merged_ledger(spark, root)
    new = lg.txs.where("extra").join(old.txs.select("txid"), "txid", "left_anti")
    outcome = forecast.mined_in_time(new, lg.relations, lg.blocks, seen_until)
    return forecast.forecast(PipelineModel.load(path), outcome).select("txid", "p", "in_time")
