"""Phrases whose words occur together far more often than apart, counted in suffix subtrees.

All suffixes of the texts, cut off after three words, form one large suffix tree. It is never built
as a whole: its first words are dealt into groups that fit in a memory budget, and each group's
subtree is built by itself, by sorting its suffixes. A first word too frequent for one group is
continued by its next words, so that its suffixes spread over several. How often a phrase occurs is
the sum of the leaves below its node.

Words are 64-bit hashes until the last steps. Only suffixes that begin with two frequent words are
shuffled, since no other can be part of a phrase that is frequent enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mempulse.llm.shingles import mixed
from mempulse.llm.storage import stored
from mempulse.session import fresh_dir

BUCKET_BITS = 21
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _END
_BYTE_VALUES = np.where(_KINDS == _WORD, np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64), np.uint64(0))
_BASE = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio


@lru_cache(maxsize=10_000)
def language_seed(language: str) -> int:
    """A number that keeps the same word of two languages apart."""
    return int.from_bytes(blake2b(language.encode(), digest_size=8).digest(), "little")


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and number of the piece of each word."""
    kinds = _KINDS[data]
    edges = np.flatnonzero(np.diff((kinds == _WORD).astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64), starts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    hashes = np.add.reduceat(_BYTE_VALUES[data[starts[0] :]] * powers[place], starts - starts[0])
    return starts, ends, hashes, np.cumsum(kinds == _END)[starts]


def suffixes(
    batches: Iterable[pa.RecordBatch], window: int = 1 << 20
) -> Iterator[tuple[np.ndarray, list[str], list[bytes] | memoryview, np.ndarray, np.ndarray]]:
    """For each stretch of text: three hashes per word, the languages and where the words lie.

    The hashes are those of the word and of the two after it, 0 beyond the end of its piece. Texts are
    read in stretches of bounded size, which overlap by two words where a piece goes on.
    """
    for batch in (whole.slice(start, 2000) for whole in batches for start in range(0, len(whole), 2000)):
        languages = batch.column(0).to_pylist()
        texts = [text.as_py().encode("utf-8", "replace").translate(_LOWER) for text in batch.column(1)]
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
        seeds = np.array([language_seed(language) for language in languages], np.uint64)
        data = b"\n".join(texts)
        at, size = 0, window
        while at < len(data):
            ends_here = at + size >= len(data)
            part = np.frombuffer(data, np.uint8, min(size, len(data) - at), at)
            starts, ends, hashes, pieces = hashed_words(part)
            # The last word may be cut off, and the two before it lack what follows them.
            count = len(starts) if ends_here else len(starts) - 3
            if count <= 0 and not ends_here:
                if len(starts):
                    size *= 2
                else:
                    at += size
                continue
            rows = np.searchsorted(begins, starts + at, side="right") - 1
            hashes = np.maximum(mixed(hashes + seeds[rows]), np.uint64(1))
            found = np.zeros((3, len(hashes)), np.uint64)
            for n in range(3):
                found[n, : len(hashes) - n] = hashes[n:] * (pieces[n:] == pieces[: len(pieces) - n])
            yield found[:, :count], languages, data, np.stack([starts, ends])[:, :count] + at, rows[:count]
            if ends_here:
                break
            at, size = at + int(starts[count]), window


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, hash, count`` of every word of each language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, languages, data, places, rows in suffixes(batches):
            words, first, counts = np.unique(hashes[0], return_index=True, return_counts=True)
            spelt = [data[start:end] for start, end in places[:, first].T]
            columns = [
                pa.array([languages[row] for row in rows[first]], pa.string()),
                pa.array(spelt, pa.binary()).cast(pa.string()),
                pa.array(words.view(np.int64)),
                pa.array(counts, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "hash", "count"])

    counted = texts.mapInArrow(count, "lang string, word string, hash long, count long")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("count").alias("count"))


class PrefixGroups:
    """Which group a suffix belongs to, by the bucket of its first word's hash.

    Neighbouring buckets share a group while they fit in the budget. A bucket that doesn't is dealt
    over several groups by its whole suffixes. Buckets without frequent words have no group.
    """

    def __init__(self, buckets: np.ndarray, totals: np.ndarray, budget: int):
        order = np.argsort(buckets)
        buckets, totals = buckets[order], totals[order]
        splits = -(-totals // budget)
        shared = np.cumsum(np.where(splits == 1, totals, 0)) // budget
        own = np.cumsum(np.where(splits == 1, 0, splits))
        self.first, self.splits = np.full(1 << BUCKET_BITS, -1, np.int32), np.ones(1 << BUCKET_BITS, np.int32)
        self.first[buckets] = np.where(splits == 1, shared, max(shared, default=0) + 1 + own - splits)
        self.splits[buckets] = splits

    @staticmethod
    def bucket(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - BUCKET_BITS)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The hashes, with 0 in place of those that no frequent word has."""
        return hashes * (self.first[self.bucket(hashes)] >= 0)

    def group(self, triples: np.ndarray) -> np.ndarray:
        bucket = self.bucket(triples[0])
        whole = mixed(mixed(triples[0] + triples[1]) + triples[2])
        return self.first[bucket] + (whole % self.splits[bucket].astype(np.uint64)).astype(np.int32)


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where in sorted rows a new combination of the columns' values begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def sorted_suffixes(triples: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different suffix once, in order, with the sum of its counts: the leaves of a subtree."""
    order = np.lexsort(triples[::-1])
    triples, counts = triples[:, order], counts[order]
    starts = runs(*triples)
    return triples[:, starts], np.add.reduceat(counts, starts) if len(starts) else counts


def count_phrases(texts: DataFrame, frequent: DataFrame, least: int, budget: int) -> DataFrame:
    """``h1, h2, h3, count`` of the phrases of two (``h3`` is 0) and three words in ``least`` places."""
    spark = texts.sparkSession
    bucket = F.shiftrightunsigned("hash", 64 - BUCKET_BITS)
    totals = frequent.groupBy(bucket.alias("bucket")).agg(F.sum("count").alias("total")).toPandas()
    groups = spark.sparkContext.broadcast(PrefixGroups(totals["bucket"].to_numpy(int), totals["total"].to_numpy(int), budget))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for triples, *_ in suffixes(batches):
            triples = np.stack([groups.value.known(column) for column in triples])
            triples[2] *= triples[1] > 0
            triples = triples[:, (triples[0] > 0) & (triples[1] > 0)]
            triples, counts = sorted_suffixes(triples, np.ones(triples.shape[1], np.int64))
            group = groups.value.group(triples)
            order = np.argsort(group, kind="stable")
            group, rows = group[order], np.vstack([triples, counts.astype(np.uint64)])[:, order]
            starts = runs(group)
            blocks = [part.tobytes() for part in np.split(rows, starts[1:], axis=1)] if len(starts) else []
            yield pa.RecordBatch.from_arrays([pa.array(group[starts]), pa.array(blocks, pa.binary())], ["group", "block"])

    def nodes_below(rows: np.ndarray) -> np.ndarray:
        leaves, counts = sorted_suffixes(rows[:3], rows[3].astype(np.int64))
        pairs = runs(*leaves[:2])
        inner = np.stack([*leaves[:2, pairs], np.zeros(len(pairs), np.uint64)])
        sums = np.add.reduceat(counts, pairs) if len(pairs) else counts
        # Other groups may hold more of a phrase whose first word was dealt over several.
        parted = groups.value.splits[groups.value.bucket(inner[0])] > 1
        kept, full = (sums >= least) | parted, (leaves[2] > 0) & (counts >= least)
        columns = np.concatenate([inner[:, kept], leaves[:, full]], axis=1).view(np.int64)
        return np.vstack([columns, np.concatenate([sums[kept], counts[full]])])

    def build(blocks: pa.Table) -> pa.Table:
        parts = [np.frombuffer(block.as_buffer(), np.uint64).reshape(4, -1) for block in blocks["block"]]
        # Suffixes that begin with the same two words are sorted together, an eighth of the group at a time.
        eighths = [((part[0] ^ part[1]) & np.uint64(7)).astype(np.uint8) for part in parts]
        found = [
            nodes_below(np.concatenate([part[:, eighth == n] for part, eighth in zip(parts, eighths)], axis=1))
            for n in range(8)
        ]
        return pa.table([*np.concatenate(found, axis=1)], ["h1", "h2", "h3", "count"])

    blocks = texts.mapInArrow(deal, "group int, block binary")
    nodes = blocks.groupBy("group").applyInArrow(build, "h1 long, h2 long, h3 long, count long")
    return nodes.groupBy("h1", "h2", "h3").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def collocations(
    docs: DataFrame,
    folder: str,
    least: int = 10,
    top: int = 2000,
    covered_percent: int = 50,
    group_words: int = 2_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two or three words.

    A phrase occurs ``a`` times, at least ``least``, within pieces of text between ``.,;:!?`` and line
    ends. Of the ways to cut it in two, the one with the lowest score counts: a million times ``a * a``
    over the product of both parts' counts ``l`` and ``r``, rounded down. Equal scores go to the shorter
    first part. ``n`` is the number of the language's words. Phrases of which a longer one covers at
    least ``covered_percent`` are left out. Ties are ranked by ``a`` and then by the phrase's bytes.

    ASCII capitals count as small letters; a NULL text is empty, and a NULL language is ``und``. Repeated
    rows count each time. Very long texts are read whole, in stretches. An empty table gives no rows.
    ``group_words`` bounds the words whose suffixes one task sorts, to twice that number.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    words = stored(spark, count_words(texts), f"{folder}/words")
    frequent = words.where(F.col("count") >= least)
    nodes = stored(spark, count_phrases(texts, frequent, least, group_words), f"{folder}/phrases")

    def word(n: int) -> DataFrame:
        return frequent.select(F.col("hash").alias(f"h{n}"), F.col("lang").alias(f"lang{n}"), F.col("word").alias(f"w{n}"), F.col("count").alias(f"f{n}"))

    def pair(a: str, b: str, count: str) -> DataFrame:
        return pairs.select(F.col("h1").alias(a), F.col("h2").alias(b), F.col("count").alias(count))

    def cut(k: int, left: str, right: str):
        a, l, r = (F.col(c).cast("decimal(38,0)") for c in ("a", left, right))
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * a * a, l * r)
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    pairs, triples = nodes.where("h3 = 0").drop("h3"), nodes.where("h3 != 0")
    inside = triples.select("h1", "h2", "count").union(triples.select("h2", "h3", "count"))
    longest = inside.groupBy("h1", "h2").agg(F.max("count").alias("longest"))
    covered = 100 * F.coalesce("longest", F.lit(0)) >= covered_percent * F.col("a")
    two = pairs.withColumnRenamed("count", "a").join(longest, ["h1", "h2"], "left").where(~covered)
    two = two.join(word(1), "h1").join(word(2), "h2").select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", cut(1, "f1", "f2").alias("cut")
    )
    three = triples.withColumnRenamed("count", "a").join(pair("h1", "h2", "f12"), ["h1", "h2"]).join(pair("h2", "h3", "f23"), ["h2", "h3"])
    three = three.join(word(1), "h1").join(word(2), "h2").join(word(3), "h3").select(
        F.col("lang1").alias("lang"),
        F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
        "a",
        F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")).alias("cut"),
    )
    # Each language is first cut down in many parts, so that no task sorts all phrases of a common one.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = two.union(three).withColumn("part", part)
    for keys in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that stand out in each language of ``documents``."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"), fresh_dir(spark, "phrases"))
