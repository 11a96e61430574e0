"""Removal of lines that many documents repeat, with an index that new batches are added to.

The index is a set of sorted runs of line hashes, each with the number of documents that hold the
line and the latest of them. A new batch is merged against the runs: lines that a run has already
settled are left out, the rest becomes a run of its own. Runs of one level are compacted into one
of the next level as soon as there are ``fanout`` of them, so a batch meets few runs, and each
row is rewritten only a few times however many batches follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.storage import stored
from mempulse.session import fresh_dir

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]


def split_lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and without ASCII capitals."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def hashed_key(key: Column) -> Column:
    """128 bits from two seeds, so that lines of a very large corpus don't collide."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


class LineRuns:
    """Levelled runs of ``h1, h2, documents, latest`` under ``folder``, sorted by hash."""

    def __init__(self, spark: SparkSession, folder: str, repeats: int = 3, fanout: int = 3):
        self.spark, self.folder = spark, folder
        self.repeats, self.fanout = repeats, fanout
        self.levels: list[list[DataFrame]] = []
        self._written = 0

    def _write(self, rows: DataFrame) -> DataFrame:
        self._written += 1
        ordered = rows.repartition(*KEY).sortWithinPartitions(*KEY)
        return stored(self.spark, ordered, f"{self.folder}/run-{self._written:06d}")

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.union, runs)
        return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("latest").alias("latest"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch's lines, one row per hash, except those already settled.

        A line is settled if a run has it in enough documents, one of them at least as late as any
        of the batch: the batch then changes nothing about it. NULL ids are earlier than all others.
        """
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("documents") >= self.repeats).select(*KEY, F.col("latest").alias("settled"))
            same = [batch[k] == settled[k] for k in KEY]
            late = batch["latest"].isNull() | (settled["settled"] >= batch["latest"])
            batch = batch.join(settled, [*same, late], "left_anti")
        new = self._write(batch)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(new)
            if len(self.levels[level]) < self.fanout:
                break
            new = self._write(self._merged(self.levels[level]))
            self.levels[level] = []

    def repeated(self) -> DataFrame:
        """``h1, h2, latest`` of the lines that enough documents hold."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.repeats).drop("documents")


def drop_repeated_lines(
    docs: DataFrame,
    folder: str,
    repeats: int = 3,
    shortest: int = 20,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with repeated lines dropped from the text, and columns ``n_lines, n_dropped``.

    A line whose key has at least ``shortest`` characters and occurs in at least ``repeats``
    documents stays only in the document with the largest id. The documents enter the index in
    ``batches`` ranges of ids, the largest first, so that lines settled by then are left out of the
    rest; only line hashes are shuffled and stored in ``folder``. A NULL text is one empty line, and
    becomes one. Identical repeated rows count as one document and are treated alike; NULL ids are
    smaller than all others. Other columns stay as they are, except that any ``n_lines`` and
    ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    row = [docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col]).alias("text_hash")]
    lines = docs.select(*row, F.posexplode(split_lines(docs[text_col])).alias("pos", "line"))
    key = line_key(F.col("line"))
    hashes = lines.withColumn("key", key).where(F.char_length("key") >= shortest)
    hashes = hashes.select("id", "text_hash", "pos", hashed_key(F.col("key")).alias("key"))
    hashes = stored(spark, hashes.select("id", "text_hash", "pos", "key.*"), f"{folder}/lines")

    ends = hashes.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    batch = F.coalesce(F.floor((F.col("id") - low) / ((high - low) // batches + 1)), F.lit(0))
    runs = LineRuns(spark, folder, repeats)
    for number in reversed(range(batches)):
        once = hashes.where(batch == number).select("id", "text_hash", *KEY).distinct()
        runs.add(once.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("id").alias("latest")))

    extra = hashes.join(runs.repeated(), KEY).where(~F.col("id").eqNullSafe(F.col("latest")))
    dropped = extra.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    dropped = stored(spark, dropped, f"{folder}/dropped")

    rows = docs.select(F.struct(*docs.columns).alias("row"), *row)
    same = rows["id"].eqNullSafe(dropped["id"]) & (rows["text_hash"] == dropped["text_hash"])
    text = F.col("row")[text_col]
    marked = rows.join(dropped, same, "left").select("row", split_lines(text).alias("lines"), "dropped")
    kept_text = F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(without_positions(F.col("lines"), F.col("dropped")), "\n")
    )
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return marked.select(
        *(kept_text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_positions(items: Column, positions: Column) -> Column:
    """The array without the elements at sorted, 0-based ``positions``: what lies between them."""
    bounds = F.concat(F.array(F.lit(-1)), positions, F.array(F.size(items)))
    between = F.transform(
        F.arrays_zip(F.slice(bounds, F.lit(1), F.size(bounds) - 1).alias("a"), F.slice(bounds, F.lit(2), F.size(bounds) - 1).alias("b")),
        lambda gap: F.slice(items, gap["a"] + 2, gap["b"] - gap["a"] - 1),
    )
    return F.flatten(between)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and a digest of its text without repeated lines."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs, fresh_dir(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
