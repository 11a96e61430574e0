"""How likely a transaction is to be mined in time, learned from the stored ledger."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mempulse.functions.scalars import micros_between
from mempulse.functions.timeparams import ntz
from mempulse.schemas import KINDS

WITHIN = timedelta(hours=1)


def mined_in_time(
    txs: DataFrame, relations: DataFrame, blocks: DataFrame, seen_until: datetime | str, within: timedelta = WITHIN
) -> DataFrame:
    """``txs`` with ``in_time``: whether a known block came at most ``within`` after ``firstseen``.

    It is NULL for transactions first seen less than ``within`` before ``seen_until``, when
    watching ended, because their time wasn't up.
    """
    times = blocks.select(F.col("hash").alias("block"), F.col("firstseen").alias("_seen"))
    first = relations.distinct().join(times, "block").groupBy("txid").agg(F.min("_seen").alias("_mined"))
    limit = within // timedelta(microseconds=1)
    in_time = F.coalesce(micros_between("firstseen", "_mined") <= limit, F.lit(False))
    watched = micros_between("firstseen", ntz(seen_until)) >= limit
    return txs.join(first, "txid", "left").withColumn("in_time", F.when(watched, in_time)).drop("_mined")


def _with_inputs(txs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``txs`` with the numbers that a forecast rests on, all known at the first sighting."""
    size = F.greatest(F.coalesce("size", F.lit(0)), F.lit(1))
    fee, priority = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("fee", "priority"))
    inputs = {
        "_fee_rate": F.log1p(fee / size),
        "_size": F.log(size),
        "_priority": F.log1p(priority),
        **{f"_is_{k}": F.coalesce(F.col("kind") == k, F.lit(False)).cast("int") for k in KINDS},
    }
    return txs.withColumns(inputs), list(inputs)


def fit_forecast(labelled: DataFrame, penalty: float = 0.01) -> PipelineModel:
    """Fit a logistic regression on the rows whose ``in_time`` is known; it needs at least one."""
    rows, inputs = _with_inputs(labelled.where(F.col("in_time").isNotNull()))
    regression = LogisticRegression(
        featuresCol="_inputs", labelCol="_outcome", probabilityCol="_odds", family="binomial", regParam=penalty
    )
    stages = [VectorAssembler(inputCols=inputs, outputCol="_inputs"), regression]
    return Pipeline(stages=stages).fit(rows.select(*inputs, F.col("in_time").cast("double").alias("_outcome")))


def forecast(model: PipelineModel, txs: DataFrame) -> DataFrame:
    """``txs`` with ``p``, the probability of being mined in time."""
    scored = model.transform(_with_inputs(txs)[0])
    return scored.select(*txs.columns, vector_to_array("_odds")[1].alias("p"))
