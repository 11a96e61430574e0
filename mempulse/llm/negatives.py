"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

Vectors are cut into halves, and each half gets the nearest centre of its own codebook. A pair of
codes is a cell, so ``n`` centres a half tell ``n * n`` cells apart. For an anchor, a half's inner
product with any vector of a code is at most that with the centre plus the anchor half's norm times
the code's radius. Cells are visited in falling order of the two halves' summed bounds, taken from a
heap, until no cell left can hold a vector that still matters.

Neighbouring cells make blocks of equal size; a cell with very many vectors spans several blocks.
An anchor is first searched for in its own block, and then only in those whose bound says that they
may hold something better.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mempulse.llm.nearest import as_matrix
from mempulse.llm.storage import stored
from mempulse.session import fresh_dir

_SLACK = 1e-6  # of a bound, far more than rounding can change in it
_CODED = "id long, label long, vector array<double>, code1 int, code2 int, far1 double, far2 double"
_FOUND = "anchor_id long, sought_for long, id long, score double"


def nearest_codes(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centre and the distance from it."""
    codes = ((book**2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)
    return codes, np.linalg.norm(rows - book[codes], axis=1)


def fit_codebook(rows: np.ndarray, codes: int, steps: int = 8) -> np.ndarray:
    """Up to ``codes`` centres by k-means, started from rows spread over the sample."""
    different = np.unique(rows, axis=0)
    book = different[np.linspace(0, len(different) - 1, min(codes, len(different))).astype(int)]
    for _ in range(steps):
        nearest, _ = nearest_codes(rows, book)
        used = np.unique(nearest)
        book = np.array([rows[nearest == code].mean(axis=0) for code in used])
    return book


class HalfSpaceCodes:
    """The codebooks of both halves of a vector."""

    def __init__(self, sample: np.ndarray, codes: int):
        self.width, self.half = sample.shape[1], sample.shape[1] // 2
        self.books = [fit_codebook(part, codes) for part in self.halves(sample)]

    def halves(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[..., : self.half], rows[..., self.half :]]

    def encode(self, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = zip(self.halves(as_matrix(frame["vector"], self.width)), self.books)
            (code1, far1), (code2, far2) = (nearest_codes(*part) for part in parts)
            yield frame.assign(code1=code1, code2=code2, far1=far1, far2=far2)

    def products(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per half, the inner products with all centres and the rows' norms."""
        parts = zip(self.halves(rows), self.books)
        return [(half @ book.T, np.linalg.norm(half, axis=-1, keepdims=True)) for half, book in parts]


class CellIndex:
    """The vectors of one block by cell."""

    def __init__(self, codes: HalfSpaceCodes, data: pd.DataFrame):
        data = data.sort_values(["code1", "code2", "id"])
        self.codes, self.ids, self.labels = codes, data["id"].to_numpy(), data["label"].to_numpy()
        self.vectors = as_matrix(data["vector"], codes.width)
        cells = data[["code1", "code2"]].to_numpy()
        starts = np.flatnonzero(np.diff(cells, axis=0, prepend=-1).any(axis=1))
        ends = [*starts[1:], len(cells)]
        self.cells = {tuple(cells[a]): np.arange(a, b) for a, b in zip(starts.tolist(), ends)}
        self.radii = [data.groupby(c)[r].max() for c, r in (("code1", "far1"), ("code2", "far2"))]

    def by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """The largest score possible in each cell and the cell's rows, highest bounds first."""
        halves = []
        for (products, norm), radii in zip(self.codes.products(anchor), self.radii):
            bounds = products[radii.index] + norm * radii.to_numpy()
            order = np.argsort(-bounds)
            halves.append((bounds[order], radii.index.to_numpy()[order]))
        (first, codes1), (second, codes2) = halves
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            rows = self.cells.get((codes1[i], codes2[j]))
            if rows is not None:
                yield -bound + _SLACK * (1 + abs(bound)), rows
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))

    def search(self, anchor, windows: list[tuple[float, float]], k: int, same_label: bool, portion: int = 1024) -> list:
        """Positions and scores of the first ``k`` rows of each window, by score and then id.

        A window ``(low, high)`` holds the rows whose score in hundredths lies between its ends.
        It is certain once the next bound is below its low end or its ``k``-th score.
        """
        vector = as_matrix([anchor.vector], self.codes.width)[0]
        found = [(np.zeros(0, int), np.zeros(0))] * len(windows)
        needed = [low / 100 for low, _ in windows]
        waiting: list[np.ndarray] = []

        def take() -> None:
            rows = np.concatenate(waiting)
            waiting.clear()
            rows = rows[((self.labels[rows] == anchor.label) == same_label) & (self.ids[rows] != anchor.anchor_id)]
            scores = self.vectors[rows] @ vector
            for n, (low, high) in enumerate(windows):
                fits = (100 * scores >= low) & (100 * scores <= high)
                held = np.concatenate([found[n][0], rows[fits]]), np.concatenate([found[n][1], scores[fits]])
                best = np.lexsort((self.ids[held[0]], -held[1]))[:k]
                found[n] = held[0][best], held[1][best]
                if len(best) == k:
                    needed[n] = max(low / 100, found[n][1][-1])

        for bound, rows in self.by_bound(vector):
            if bound < min(needed):
                break
            waiting.append(rows)
            if sum(map(len, waiting)) >= portion:
                take()
        if waiting:
            take()
        return found


class MultiIndex:
    """An index of ``id, label, vector`` rows, stored by block in ``folder``."""

    def __init__(self, data: DataFrame, folder: str, codes: int | None, sample_rows: int, block_rows: int, anchor_block: int):
        self.spark, self.folder, self.anchor_block = data.sparkSession, folder, anchor_block
        once = data.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        rows = stored(self.spark, once.select("id", F.col("row.label").cast("long").alias("label"), "row.vector"), f"{folder}/rows")
        self.rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not self.rows:
            return
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
        self.codes = HalfSpaceCodes(as_matrix(sample["vector"], max(2, width)), codes or round(self.rows**0.25) + 1)
        coded = stored(self.spark, rows.mapInPandas(self.codes.encode, _CODED), f"{folder}/coded")

        cells = coded.groupBy("code1", "code2").count().toPandas().sort_values(["code1", "code2"])
        cells["before"] = cells["count"].cumsum() - cells["count"]
        cells = self.spark.createDataFrame(cells, "code1 int, code2 int, count long, before long")
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(1 << 20)
        block = F.floor((F.col("before") + share * F.col("count")) / block_rows).cast("int")
        placed = coded.join(F.broadcast(cells), ["code1", "code2"]).withColumn("block", block).drop("count", "before")
        self.placed = stored(self.spark, placed, f"{folder}/placed")
        parts = self.placed.groupBy("block", "code1", "code2").agg(F.max("far1").alias("far1"), F.max("far2").alias("far2"))
        self.parts = parts.toPandas().sort_values("block", ignore_index=True)

    def blocks_within_reach(self, asking: DataFrame) -> DataFrame:
        """``asking`` once per block whose best bound is at least ``least``, except ``searched``."""
        codes, parts = self.codes, self.parts
        blocks, starts = np.unique(parts["block"], return_index=True)

        def deal(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            step = max(1, 4_000_000 // len(parts))
            for frame in (frame[at : at + step] for frame in frames for at in range(0, len(frame), step)):
                (first, norm1), (second, norm2) = codes.products(as_matrix(frame["vector"], codes.width))
                bounds = first[:, parts["code1"]] + norm1 * parts["far1"].to_numpy()
                bounds += second[:, parts["code2"]] + norm2 * parts["far2"].to_numpy()
                bounds = np.maximum.reduceat(bounds, starts, axis=1)
                bounds += _SLACK * (1 + np.abs(bounds))
                reach = (bounds >= frame[["least"]].to_numpy()) & (blocks != frame[["searched"]].to_numpy())
                row, block = np.nonzero(reach)
                yield frame.iloc[row].assign(block=blocks[block])

        return asking.mapInPandas(deal, f"{_schema(asking)}, block int")

    def search(self, asking: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The first ``k`` matches of each window in the blocks that ``asking`` names, per block.

        ``asking`` has ``anchor_id, label, vector, block`` and ``windows``, an array of
        ``sought_for, low, high``.
        """
        codes, groups = self.codes, -(-asking.select("anchor_id").distinct().count() // self.anchor_block)
        group = F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")
        wanted = asking.select("anchor_id", "label", "vector", "windows", "block", group.alias("group"))
        data = self.placed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1)))))

        def solve(anchors: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
            rows = []
            index = CellIndex(codes, data) if len(anchors) and len(data) else None
            for anchor in anchors.itertuples() if index else ():
                windows = [(w["low"], w["high"]) for w in anchor.windows]
                for window, (at, scores) in zip(anchor.windows, index.search(anchor, windows, k, same_label)):
                    rows += [(anchor.anchor_id, window["sought_for"], i, s) for i, s in zip(index.ids[at], scores)]
            return pd.DataFrame(rows, columns=["anchor_id", "sought_for", "id", "score"])

        return wanted.groupBy("block", "group").cogroup(data.groupBy("block", "group")).applyInPandas(solve, _FOUND)


def _schema(frame: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema)


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "sought_for").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    data: DataFrame,
    is_anchor: str,
    folder: str,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    codes: int | None = None,
    sample_rows: int = 20_000,
    block_rows: int = 20_000,
    anchor_block: int = 2000,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``data`` has ``id``, ``label`` (never NULL) and ``vector`` (``array<double>``, finite). Scores are
    inner products. An anchor's positives are its best ``positives`` other rows of its label; for each
    of them the best ``negatives`` rows of other labels follow whose score lies between the ``window``'s
    percentages of the positive's score. Ties go to the smaller id, and fewer rows are returned where
    there are no more. Results are exact as long as all sums are whole numbers below 2**53 / 100.

    The codebooks are learnt from at most ``sample_rows`` vectors; every row is indexed. By default
    the number of codes grows with the fourth root of the rows. Rows without an id take no part, and
    of rows with one id only the smallest counts. Shorter vectors are filled up with zeros. An empty
    table gives no rows.
    """
    spark = data.sparkSession
    index = MultiIndex(data, folder, codes, sample_rows, block_rows, anchor_block)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not index.rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    anchors = index.placed.where(is_anchor).select(F.col("id").alias("anchor_id"), "label", "vector", "block")
    everything = F.expr("array(named_struct('sought_for', 0L, 'low', double('-inf'), 'high', double('inf')))")
    anchors = anchors.withColumn("windows", everything)

    near = stored(spark, index.search(anchors, positives, same_label=True), f"{folder}/own-block")
    reached = near.groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    least = F.when(F.col("n") >= positives, F.col("score")).otherwise(F.lit(float("-inf")))
    others = anchors.join(reached, "anchor_id", "left").select(
        "anchor_id", "label", "vector", "windows", least.alias("least"), F.col("block").alias("searched")
    )
    far = index.search(index.blocks_within_reach(others), positives, same_label=True)
    best = _first(near.union(far), positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = stored(spark, best, f"{folder}/positives")

    low, high = (F.col("positive_score") * share for share in window)
    windows = best.where(low <= high).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("sought_for"), low.alias("low"), high.alias("high"))).alias("windows"),
        (F.min(low) / 100).alias("least"),
    )
    wanted = anchors.drop("windows", "block").join(windows, "anchor_id").withColumn("searched", F.lit(-1))
    found = _first(index.search(index.blocks_within_reach(wanted), negatives, same_label=False), negatives)
    found = found.select("anchor_id", F.col("sought_for").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best, ["anchor_id", "positive_id"]).select(*columns)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of the ``embeddings`` whose id is divisible by 100, with five positives each.

    Components are taken as whole 256ths, so scores are whole numbers. Where the id is divisible by 7,
    the label is first replaced by the next of the ten. Rows without a label and vectors that are NULL
    or hold NULL, NaN or infinite components take no part.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select(F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).withColumn("vector", whole)
    found = hard_negatives(usable, "id % 100 = 0", fresh_dir(spark, "negatives"))
    return found.select(*(F.col(c) if c == "rank" else F.col(c).cast("long").alias(c) for c in found.columns))
