"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.characters import code_points, hashed_ngrams

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngram_buckets(text: str, longest: int, bits: int) -> np.ndarray:
    """The bucket of every character n-gram of 1 to ``longest`` characters, one per position.

    Runs of anything but letters count as one space, and case doesn't count.
    """
    cleaned = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    return np.concatenate(hashed_ngrams(code_points(cleaned), longest, bits))


def parts(text: str, characters: int = 250_000) -> Iterator[str]:
    """A long text in parts that end with a word, so that its n-grams are never all held at once."""
    start = 0
    while start < len(text):
        gap = _NOT_LETTERS.search(text, start + characters)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[bucket, language]`` of n-grams; languages are equally likely before."""

    languages: list[str]
    log_probability: np.ndarray
    longest: int
    bits: int

    def score(self, texts: Iterable[str | None], batch_ngrams: int = 2_000_000) -> pd.DataFrame:
        """``lang, score`` per text: the likeliest language and its posterior probability.

        Of equally likely languages, the first in alphabetical order counts.
        """
        texts = list(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        rows: list[int] = []
        found: list[np.ndarray] = []
        held = 0

        def add_up() -> None:
            if rows:
                starts = np.cumsum([0, *(len(b) for b in found[:-1])])
                terms = self.log_probability[np.concatenate(found)]
                np.add.at(totals, rows, np.add.reduceat(terms, starts, axis=0, dtype=np.float64))

        known = np.array([bool(self.languages) and has_letter(text) for text in texts], bool)
        for row in np.flatnonzero(known).tolist():
            for part in parts(texts[row]):
                rows.append(row)
                found.append(ngram_buckets(part, self.longest, self.bits))
                held += len(found[-1])
                if held > batch_ngrams:
                    add_up()
                    rows, found, held = [], [], 0
        add_up()
        if not self.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(self.languages, object)[best]
        return pd.DataFrame({"lang": np.where(known, names, UNDETERMINED), "score": np.where(known, share, 0.0)})


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 5000,
    longest: int = 4,
    bits: int = 16,
    smoothing: float = 0.5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn from the rows whose language and text are known.

    A random sample of about ``texts_per_language`` texts of each language is enough for its
    n-gram frequencies; languages with fewer texts use all. The driver gets one count per language
    and bucket. Without a usable row the model knows no language and predicts ``und``.
    """
    known = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).dropna()
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in sizes.items()}, seed=17)

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                if has_letter(text):
                    held = counts.setdefault(lang, np.zeros(1 << bits, np.int64))
                    for part in parts(text):
                        held += np.bincount(ngram_buckets(part, longest, bits), minlength=1 << bits)
        for lang, held in counts.items():
            buckets = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": buckets, "n": held[buckets]})

    rows = sample.mapInPandas(count, "lang string, bucket long, n long")
    counted = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.full((1 << bits, len(languages)), smoothing)
    place = {lang: i for i, lang in enumerate(languages)}
    table[counted["bucket"].to_numpy(int), counted["lang"].map(place).to_numpy(int)] += counted["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), longest, bits)


def predict_language(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A struct ``lang, score`` for a text column; ``und`` and 0 if it is NULL or has no letter.

    The model's size is fixed by its buckets and languages, so it is broadcast.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.score(texts)

    return predict(text)


def held_out(doc_id: str) -> Column:
    """A fixed fifth of documents, kept from learning to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text by a model of the labelled rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), predict_language(spark, model, "text").alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
