"""Reading the ledger and the landed feeds with their fixed schemas.

A table is a Parquet file or folder ``<root>/<name>.parquet`` (or any list of paths). The schema
is never inferred: files are checked against the declared ``StructType`` by name and type, and
a mismatch is an error rather than a silent cast or a column of NULLs.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mempulse.schemas import FEEDS, LEDGER


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


# Files already checked against a schema in this process. Ledger inputs and committed versions are
# immutable once written, so one check per file is enough.
_VERIFIED: set[tuple[str, str]] = set()
_VERIFIED_LOCK = threading.Lock()


def verify_schema(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, name: str = "table"
) -> None:
    """Refuse files whose columns or types differ from ``schema`` (names and types, in order).

    Only the footers of files not checked before are read, several at a time; no pages are.
    """
    wanted = schema.simpleString()
    files = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths).inputFiles()
    with _VERIFIED_LOCK:
        new = [file for file in files if (file, wanted) not in _VERIFIED]

    def shape(file: str) -> list[tuple[str, str]]:
        return _shape(spark.read.parquet(file).schema)

    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, columns in zip(new, pool.map(shape, new)):
            if columns != _shape(schema):
                raise SchemaMismatch(f"{name}: {file} has {columns}, expected {_shape(schema)}")
    with _VERIFIED_LOCK:
        _VERIFIED.update((file, wanted) for file in new)


def read_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    name: str = "table",
    verify: bool = True,
) -> DataFrame:
    """Read Parquet with ``schema``; with ``verify``, refuse files whose footers disagree."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if verify:
        verify_schema(spark, paths, schema, name)
    return spark.read.schema(schema).parquet(*paths)


class Ledger:
    """The five stored tables of one ledger, each opened (and checked) when first used."""

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        unknown = set(tables) - set(LEDGER)
        if unknown or set(LEDGER) - set(tables):
            raise ValueError(f"a ledger has exactly the tables {sorted(LEDGER)}")
        self._sources = dict(tables)
        self._open: dict[str, DataFrame] = {}
        self._recent_txs: Callable[[datetime], DataFrame] = lambda since: self.txs

    def with_recent_txs(self, read: Callable[[datetime], DataFrame]) -> Ledger:
        """The ledger with a cheaper way to read the transactions first seen since a time."""
        self._recent_txs = read
        return self

    def txs_since(self, since: datetime) -> DataFrame:
        """All transactions first seen since then, and possibly earlier ones."""
        return self._recent_txs(since)

    def table(self, name: str) -> DataFrame:
        if name not in self._open:
            src = self._sources[name]
            self._open[name] = src if isinstance(src, DataFrame) else src()
        return self._open[name]

    @property
    def txs(self) -> DataFrame:
        return self.table("txs")

    @property
    def tx_features(self) -> DataFrame:
        return self.table("tx_features")

    @property
    def txouts(self) -> DataFrame:
        return self.table("txouts")

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def relations(self) -> DataFrame:
        return self.table("relations")


def read_ledger(spark: SparkSession, root: str, verify: bool = True) -> Ledger:
    """The five ledger tables under ``root`` with their fixed schemas."""
    def opener(name: str, schema: T.StructType):
        return lambda: read_table(spark, table_path(root, name), schema, name, verify)

    return Ledger(**{name: opener(name, schema) for name, schema in LEDGER.items()})


def read_feed(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """One landed feed (``tx_sightings``, ``block_sightings``, ``mempool_polls``, ``live_messages``)."""
    return read_table(spark, table_path(root, name), FEEDS[name], name, verify)


def scan_ledger(ledger: Ledger) -> DataFrame:
    """Row count of each ledger table, repeated rows counted.

    The five counts are computed as one union of global aggregates, so Spark answers them in one
    job, largely from Parquet metadata.
    """
    parts = [
        ledger.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in LEDGER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
