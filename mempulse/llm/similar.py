"""Groups of near-duplicate documents: a similarity join of shingle sets by parity sketches.

Documents are linked when the Jaccard similarity of their sets of five-word shingles is at least
0.75. Sets that share a signature (:mod:`mempulse.llm.shingles`) are candidates. Within a group of
candidates, each is first compared with the group's smallest document only, because most large
groups are copies of one text; then pairs that these links haven't connected yet are compared, if
their sketches allow it. Every comparison that counts is one of the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mempulse.llm.graph import components
from mempulse.llm.shingles import SKETCH_BITS, are_similar, parity_sketch, shingle_set, signatures
from mempulse.llm.storage import stored
from mempulse.session import fresh_dir

_SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
_SET_ID = ["n_shingles", "sum", "xor"]


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, 128 bits that identify the set, its sketch and
    signatures."""
    names = ["doc_id", *_SET_ID, *_SKETCH]

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                rows, found = [], []
                for text in batch.column(1):
                    shingles = shingle_set(text.as_py())
                    total, xor = shingles.sum(), (shingles * (shingles | 1)).sum()
                    rows.append([len(shingles), int(total.view("i8")), int(xor.view("i8")), *parity_sketch(shingles).tolist()])
                    found.append(signatures(shingles))
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                arrays = [batch.column(0), *columns, pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, [*names, "signatures"])

    return docs.mapInArrow(describe, ", ".join(f"{n} long" for n in names) + ", signatures array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of document ids whose whole shingle sets are similar."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            similar = []
            for a, b, text_a, text_b in zip(*(column for column in batch.columns)):
                if a not in known:
                    known = {a: shingle_set(text_a.as_py())}
                similar.append(are_similar(known[a], shingle_set(text_b.as_py())))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def sketches_allow(a: str, b: str) -> Column:
    """Whether two sets' sizes and sketches leave a similarity of 0.75 possible."""
    distance = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in _SKETCH))
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (distance * 7 <= sizes[0] + sizes[1]) & (F.least(*sizes) * 4 >= F.greatest(*sizes) * 3)


def near_duplicates(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest document id reachable by links.

    Texts without words have no shingles and are linked with nothing. Rows with equal ids count as
    one document with several texts; a row with a NULL id takes the component of its exact copies,
    or none. An empty table gives no rows. Intermediate tables are stored in ``folder``.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    sets = stored(spark, describe_sets(texts), f"{folder}/sets")
    copies = sets.where("n_shingles > 0").groupBy(*_SET_ID).agg(F.min("doc_id").alias("first"))
    copies = stored(spark, copies, f"{folder}/copies")
    distinct = sets.join(copies.select(*_SET_ID, F.col("first").alias("doc_id")), [*_SET_ID, "doc_id"], "left_semi")

    # Dealt once by signature, for the groups' smallest documents as well as for their members.
    signed = distinct.select("doc_id", F.explode("signatures").alias("signature")).repartition("signature")
    shared = signed.groupBy("signature").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    members = signed.join(shared.where("first < last").select("signature", "first"), "signature")
    members = stored(spark, members, f"{folder}/members")
    candidates = members.select("doc_id").distinct()
    sketched = stored(spark, distinct.select("doc_id", "n_shingles", *_SKETCH).join(candidates, "doc_id", "left_semi"), f"{folder}/sketches")
    candidate_texts = stored(spark, texts.join(candidates, "doc_id", "left_semi"), f"{folder}/texts")

    with_sketch = F.struct("n_shingles", *_SKETCH)
    stars = members.where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    compared = (
        stars.join(sketched.select(F.col("doc_id").alias("a"), with_sketch.alias("x")), "a")
        .join(sketched.select(F.col("doc_id").alias("b"), with_sketch.alias("y")), "b")
        .where(sketches_allow("x", "y")).select("a", "b")
    )
    links = stored(spark, similar_pairs(compared, candidate_texts), f"{folder}/links")
    connected = components(links, f"{folder}/connected")

    placed = members.join(connected.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "signature", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(mixed.where("low < high").select("signature"), "signature")
    apart = apart.groupBy("doc_id", "component").agg(F.sort_array(F.collect_set("signature")).alias("all"))
    apart = apart.join(sketched, "doc_id").select(
        "doc_id", "component", with_sketch.alias("sketch"), "all", F.posexplode("all").alias("place", "signature")
    )
    # With the smaller signatures at hand, a pair is compared only for the first one it shares.
    apart = apart.withColumn("smaller", F.slice("all", F.lit(1), F.col("place"))).drop("all", "place")
    apart = stored(spark, apart, f"{folder}/apart")
    x, y = apart.alias("p"), apart.alias("q")
    same = (F.col("p.signature") == F.col("q.signature")) & (F.col("p.component") < F.col("q.component"))
    first_shared = ~F.arrays_overlap("p.smaller", "q.smaller")
    pairs = x.join(y, same & sketches_allow("p.sketch", "q.sketch") & first_shared)
    pairs = pairs.select(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b"))
    more = stored(spark, similar_pairs(pairs, candidate_texts), f"{folder}/more-links")
    final = components(links.union(more), f"{folder}/components").withColumnRenamed("node", "first")

    grouped = copies.join(final, "first", "left").select(*_SET_ID, F.coalesce("component", "first").alias("component"))
    own = sets.select("doc_id", *_SET_ID).join(grouped, _SET_ID, "left")
    return own.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs, fresh_dir(spark, "near-duplicates"))
