"""Exact histogram of documents' token counts, and what it answers for any context limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mempulse.llm.encoding import encode_rows, id_and_text, vocabulary_file


def length_histogram(
    docs: DataFrame, vocabulary: str, end_id: int | None = None, text_col: str = "text"
) -> DataFrame:
    """``n_tokens, documents``: how many documents have each encoded length.

    A NULL or empty text counts as one of no tokens (plus the end id, if there is one). Ids are
    not used, so repeated rows count each time; an empty table gives no rows.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(ids) // 4 for _, ids in encode_rows([batch], vocabulary, end_id)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    texts = id_and_text(docs.select(F.lit(0).alias("doc_id"), docs[text_col].alias("text")), "doc_id", "text")
    lengths = texts.mapInArrow(count, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def length_table(histogram: DataFrame) -> DataFrame:
    """The histogram with the sums that answer questions about lengths, one row per length.

    * ``documents_from``, ``tokens_from``: documents at least this long, and their tokens
    * ``share_to``: the share of documents at most this long, so the shortest length whose share
      reaches ``p`` is the ``p`` quantile
    * ``tokens_kept``: all documents' tokens when each is truncated to this length

    Only one row per distinct length is gathered, which the longest document bounds.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    all_lengths = Window.partitionBy()
    tokens = F.col("documents") * F.col("n_tokens")
    sums = histogram.select(
        "n_tokens",
        "documents",
        F.sum("documents").over(longer).alias("documents_from"),
        F.sum(tokens).over(longer).alias("tokens_from"),
        F.sum("documents").over(all_lengths).alias("all_documents"),
        F.sum(tokens).over(all_lengths).alias("all_tokens"),
    )
    documents_to = F.col("all_documents") - F.col("documents_from") + F.col("documents")
    shorter_tokens = F.col("all_tokens") - F.col("tokens_from")
    return sums.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        (documents_to / F.col("all_documents")).alias("share_to"),
        (shorter_tokens + F.col("n_tokens") * F.col("documents_from")).alias("tokens_kept"),
    )


def tokens_kept_at(table: DataFrame, limit: int) -> int:
    """All documents' tokens when each is truncated to any ``limit``, from :func:`length_table`."""
    row = table.where(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    if row is None:
        return table.agg(F.coalesce(F.max("tokens_kept"), F.lit(0))).first()[0]
    return row["tokens_kept"] - (row["n_tokens"] - limit) * row["documents_from"]


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Lengths of all ``documents`` in tokens, with totals, quantiles and truncated totals."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return length_table(length_histogram(docs, vocabulary_file("byte_bpe_50k.json")))
