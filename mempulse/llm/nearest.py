"""Exact top-k search by inner product, as a join of Voronoi cells.

Queries and data are grouped by their nearest pivot. For a query ``q`` of a cell with pivot ``p``
and a vector ``x`` of a cell with pivot ``c``, the inner product differs from ``p.c`` by at most
``radius * |c| + |q| * |x - c|``, where ``radius`` is the largest distance of the cell's queries
from ``p``. Summaries of the cells (a few numbers each) so give every query cell a score that its
queries' k-th best match reaches for certain. Neighbouring query cells are put together into groups
of a useful size, and each vector is sent only to the groups in which it may reach that score: once
per group at most, however little the bounds tell about widely spread vectors. There, blocks of
bounded size are solved by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mempulse.llm.storage import stored
from mempulse.session import fresh_dir

_SLACK = 1e-6  # of the numbers compared, far more than rounding can change in the bounds


def as_matrix(vectors: Iterable, dimensions: int) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), dimensions))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id, vector`` with the number of the nearest pivot, the distance to it and the norm."""

    def nearest(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = as_matrix(frame["vector"], pivots.shape[1])
            squares = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
            cell = squares.argmin(axis=1) if len(rows) else np.zeros(0, int)
            radius = np.linalg.norm(rows - pivots[cell], axis=1)
            yield frame.assign(cell=cell, radius=radius, norm=np.linalg.norm(rows, axis=1))

    return vectors.mapInPandas(nearest, "id long, vector array<double>, cell int, radius double, norm double")


def needed_radii(pivots: np.ndarray, queries: pd.DataFrame, closest: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_cell, cell, least``: a vector of ``cell`` matters to ``query_cell`` from this radius on.

    ``queries`` has ``cell, radius, norm`` (the largest ones) of each query cell; ``closest`` has
    ``cell, radius`` of each data cell's ``k + 1`` vectors nearest to the pivot, one more than k
    because a query may be among the data.
    """
    norms = np.linalg.norm(pivots, axis=1)
    found = []
    for query in queries.itertuples():
        between = pivots @ pivots[query.cell]
        spread = query.radius * norms
        cells = closest["cell"].to_numpy(int)
        certain = (between - spread)[cells] - query.norm * closest["radius"].to_numpy(float)
        reached = np.sort(certain)[-(k + 1)] if len(certain) > k else -np.inf
        missing = reached - between - spread
        slack = _SLACK * (1 + abs(reached) + abs(between) + spread) if np.isfinite(reached) else 0
        with np.errstate(divide="ignore", invalid="ignore"):
            least = np.where(missing - slack <= 0, 0.0, (missing - slack) / query.norm)
        found.append(pd.DataFrame({"query_cell": query.cell, "cell": np.arange(len(pivots)), "least": least}))
    return pd.concat(found) if found else pd.DataFrame({"query_cell": [], "cell": [], "least": []})


def group_cells(pivots: np.ndarray, counts: dict[int, int], size: int) -> dict[int, int]:
    """A group for each query cell: neighbours in turn, until a group has ``size`` queries."""
    groups: dict[int, int] = {}
    left, group, held = set(counts), 0, 0
    cell = min(left, default=None)
    while left:
        left.remove(cell)
        if held and held + counts[cell] > size:
            group, held = group + 1, 0
        groups[cell] = group
        held += counts[cell]
        cell = min(left, key=lambda other: np.linalg.norm(pivots[other] - pivots[cell]), default=None)
    return groups


def best_matches(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id, id, score`` of each query's ``k`` best, ties to smaller ids, never itself."""
    data = data.sort_values("id")
    ids = data["id"].to_numpy()
    width = max([0, *map(len, queries["vector"]), *map(len, data["vector"])])
    scores = as_matrix(queries["vector"], width) @ as_matrix(data["vector"], width).T
    scores[queries["id"].to_numpy()[:, None] == ids] = -np.inf
    parts = []
    for query_id, row in zip(queries["id"], scores):
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        chosen = np.flatnonzero((row >= least) & (row > -np.inf))
        chosen = chosen[np.argsort(-row[chosen], kind="stable")][:k]
        parts.append(pd.DataFrame({"query_id": query_id, "id": ids[chosen], "score": row[chosen]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []})


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    folder: str,
    k: int = 5,
    pivots: int = 32,
    query_block: int = 2000,
    data_block: int = 20_000,
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of ``data`` with the largest inner products.

    Both inputs have columns ``id`` (never NULL) and ``vector`` (``array<double>``, finite). Ties go
    to the smaller id; a query never matches its own id; with fewer than ``k`` other rows it gets
    all of them. Shorter vectors are filled up with zeros. Empty inputs give no rows. Scores are
    exact as long as all products and sums are whole numbers below 2**53.
    """
    spark = data.sparkSession
    data, queries = data.select("id", "vector"), queries.select("id", "vector")
    rows, width = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    query_width = queries.agg(F.max(F.size("vector"))).first()[0]
    if not rows or query_width is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    sample = data.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    centres = np.unique(as_matrix(sample["vector"], max(width, query_width)), axis=0)

    placed = stored(spark, in_cells(data, centres), f"{folder}/data")
    asking = stored(spark, in_cells(queries, centres), f"{folder}/queries")
    order = F.row_number().over(Window.partitionBy("cell").orderBy("radius"))
    closest = placed.select("cell", "radius").withColumn("n", order).where(F.col("n") <= k + 1).toPandas()
    largest = asking.groupBy("cell").agg(
        F.max("radius").alias("radius"), F.max("norm").alias("norm"), F.count("*").alias("queries")
    ).toPandas()
    groups = group_cells(centres, dict(zip(largest["cell"], largest["queries"])), query_block)
    needed = needed_radii(centres, largest, closest, k)
    needed = needed.assign(group=needed["query_cell"].map(groups)).groupby(["group", "cell"], as_index=False)
    needed = spark.createDataFrame(needed["least"].min(), "group int, cell int, least double")
    group_of = spark.createDataFrame([(int(c), g) for c, g in groups.items()], "cell int, group int")

    query_blocks = -(-int(largest["queries"].max()) // query_block)
    data_blocks = -(-rows // data_block)

    def by_hash(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    sent = placed.join(F.broadcast(needed), "cell").where("radius >= least").select(
        "id", "vector", "group", by_hash(data_blocks).alias("data_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    asked_for = asking.join(F.broadcast(group_of), "cell").select(
        "id", "vector", "group", by_hash(query_blocks).alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1))).alias("data_block"),
    )
    block = ["group", "query_block", "data_block"]

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        return best_matches(queries, data, k)

    found = asked_for.groupBy(*block).cogroup(sent.groupBy(*block)).applyInPandas(
        solve, "query_id long, id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all ``embeddings`` of each one whose id is divisible by 50.

    Components are taken as whole 256ths, so scores are whole numbers. Vectors that are NULL or
    hold NULL, NaN or infinite components take no part.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    usable = vectors.where(F.col("vector").isNotNull() & finite).select("id", whole.alias("vector"))
    found = top_k_join(usable.where("id % 50 = 0"), usable, fresh_dir(spark, "nearest"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
