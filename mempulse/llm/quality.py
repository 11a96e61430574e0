"""Document scores from the cross-entropy difference of two character n-gram models.

A *target* model is learnt from documents known to be good and a *background* model from all
documents. A document whose characters the target model predicts better than the background model
(a negative difference) resembles the good ones. Both models have the same order, smoothing and
vocabulary, and the background's counts are scaled to the target's total, so that only what they
learnt differs, not how much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.characters import code_points, hashed_ngrams

_START, _END = "\x02", "\x03"
SCORE = "n_tokens long, target_loss double, background_loss double, difference double"


def _grams(text: str | None, order: int, bits: int) -> list[np.ndarray]:
    return hashed_ngrams(code_points(_START * (order - 1) + (text or "") + _END), order, bits)


@dataclass(frozen=True)
class LanguageModelPair:
    """``counts[length - 1, bucket, model]`` of n-grams, for target (0) and background (1)."""

    counts: np.ndarray
    order: int
    bits: int
    strength: float
    characters: np.ndarray
    vocabulary: int

    def losses(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of tokens (characters and the end) and both models' mean loss in nats.

        An n-gram's probability is its relative frequency after its first ``n - 1`` characters,
        mixed with that of the shorter n-gram as if seen ``strength`` times.
        """
        found = [self.counts[n][buckets] for n, buckets in enumerate(_grams(text, self.order, self.bits))]
        length = len(found[-1])
        unseen = self.strength / self.vocabulary
        probability = (found[0][-length:] + unseen) / (self.characters + self.strength)
        for shorter, longer in zip(found, found[1:]):
            count = longer[-length:]
            context = np.maximum(shorter[-length - 1 : -1], count)
            probability = (count + self.strength * probability) / (context + self.strength)
        return length, -np.log(probability).mean(axis=0)


def bucket_bits(characters: int) -> int:
    """Enough buckets for the n-grams of a corpus: 2**20 for 2**25 characters, and twice as many for
    every 32 times more text, up to 2**23 (256 MB a model)."""
    return min(23, 20 + max(0, characters.bit_length() - 25) // 5)


def fit_language_models(
    docs: DataFrame, good: Column, order: int = 4, bits: int | None = None, strength: float = 20.0, text_col: str = "text"
) -> LanguageModelPair:
    """Count the n-grams of all documents, and apart from them those where ``good`` is true.

    Each length has ``2**bits`` buckets, by default as many as :func:`bucket_bits` gives. Tasks send one
    row per n-gram they have seen; the driver gets at most one per bucket. An empty table gives models
    that find all texts equally likely.
    """
    if bits is None:
        bits = bucket_bits(docs.agg(F.sum(F.char_length(docs[text_col]))).first()[0] or 0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, order << bits), np.int32)
        for batch in batches:
            for text, is_good in zip(batch.column(0), batch.column(1).to_pylist()):
                for n, buckets in enumerate(_grams(text.as_py(), order, bits)):
                    np.add.at(held[0 if is_good else 1], buckets + np.uint32(n << bits), np.int32(1))
        seen = np.flatnonzero(held.any(axis=0))
        columns = [pa.array(seen), pa.array(held[0, seen], pa.int64()), pa.array(held[:, seen].sum(axis=0), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["gram", "target", "background"])

    texts = docs.select(docs[text_col].alias("text"), F.coalesce(good, F.lit(False)).alias("good"))
    rows = texts.mapInArrow(count, "gram long, target long, background long")
    sums = rows.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toPandas()
    counts = np.zeros((order << bits, 2), np.float32)
    counts[sums["gram"].to_numpy(int)] = sums[["target", "background"]].to_numpy(float)
    counts = counts.reshape(order, 1 << bits, 2)
    characters = counts[0].sum(axis=0, dtype=float)
    if characters.all():
        counts[:, :, 1] *= characters[0] / characters[1]
        characters[1] = characters[0]
    vocabulary = np.count_nonzero(counts[0].any(axis=1)) + 1
    return LanguageModelPair(counts, order, bits, strength, characters, vocabulary)


def loss_difference(spark: SparkSession, models: LanguageModelPair, text: str | Column) -> Column:
    """A struct (:data:`SCORE`) for a text column; a NULL or empty text has only its end to predict.

    The models' size is fixed by their buckets, so they are broadcast.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf(SCORE)
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.losses(text) for text in texts]
        target, background = np.array([loss for _, loss in found], float).reshape(-1, 2).T
        return pd.DataFrame(
            {
                "n_tokens": [tokens for tokens, _ in found],
                "target_loss": target,
                "background_loss": background,
                "difference": target - background,
            }
        )

    return score(text)


def known_good(labels: DataFrame) -> DataFrame:
    """``doc_id, good`` of all documents labelled good, without any contrary label."""
    agreed = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    return agreed.select("doc_id", F.lit(True).alias("good"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How much better each document fits those labelled good than the whole corpus.

    The target model learns from every good document, the background model from all documents. Texts
    are dealt by id to meet their labels, since the good ids of a large corpus don't fit in each task.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    good = known_good(spark.read.parquet(f"{root}/labels.parquet")).hint("shuffle_hash")
    models = fit_language_models(docs.join(good, "doc_id", "left"), F.col("good"))
    return docs.select("doc_id", loss_difference(spark, models, "text").alias("score")).select("doc_id", "score.*")
