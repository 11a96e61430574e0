"""From raw documents to packed training sequences, in stages that each store their result.

``STAGES`` lists the stages in order. Each function takes ``(spark, docs, root)`` and works on all
documents that the stage before it kept; ``root`` is the folder of the source tables. All stages
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.contamination import leaked_passages
from mempulse.llm.encoding import vocabulary_file
from mempulse.llm.language import UNDETERMINED, fit_language_model, predict_language
from mempulse.llm.lines import drop_repeated_lines
from mempulse.llm.packing import pack_documents
from mempulse.llm.similar import near_duplicates
from mempulse.llm.storage import stored
from mempulse.session import fresh_dir

LEAST_LANGUAGE_SCORE = 0.5
LEAST_PASSAGE_CHARACTERS = 12


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those whose likeliest language is less than even odds.

    Without any labelled text no language can be told, and every text with a letter stays.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = predict_language(spark, model, docs["text"])
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that at least three documents hold from all but the latest of them."""
    kept = drop_repeated_lines(docs, fresh_dir(spark, "pipeline-lines")).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: that with the smallest id, if any has one.

    Ids may be repeated or NULL, so rows are numbered, and stored because numbers given anew may differ.
    """
    folder = fresh_dir(spark, "pipeline-duplicates")
    row = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    rows = stored(spark, docs.withColumn(row, F.monotonically_increasing_id()), f"{folder}/rows")
    groups = near_duplicates(rows, folder, id_col=row)
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias(row), "component_id")
    copies = stored(spark, copies, f"{folder}/copies-of-rows")
    firsts = copies.select(F.col("component_id").alias(row), "component_id").distinct()
    members = copies.union(firsts).join(rows.select(row, "doc_id"), row)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("kept")
    kept = members.groupBy("component_id").agg(smallest).select(f"kept.{row}")
    dropped = stored(spark, members.select(row).join(kept, row, "left_anti"), f"{folder}/dropped")
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark.

    Items of fewer than 12 characters, such as a bare name or number, also stand in clean documents.
    """
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    telling = benchmark.where(F.char_length(F.trim("text")) >= LEAST_PASSAGE_CHARACTERS)
    return docs.where(F.size(leaked_passages(docs["text"], telling)) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into training sequences, one row per piece."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    folder = fresh_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, root), f"{folder}/{number}-{name}")
    return docs
