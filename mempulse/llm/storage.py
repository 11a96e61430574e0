"""Binary files that tasks write to and read from the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create(folder: str, prefix: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """URI, file system and path of a new file; a retried task gets another name."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system, f"{path}/{name}"


def open_input(uri: str):
    """A random-access file for a URI or an absolute path."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def stored(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to Parquet once and read back, so later steps never compute it again.

    The shuffle files of the write are removed right after it. They would otherwise stay until the
    driver collects garbage, and those of many steps in a row can fill the disks.
    """
    conf = frame.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLE_FILES, "false")
    conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(_REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(frame.schema).parquet(path)


def one_task_per_row(manifest: DataFrame) -> DataFrame:
    """A table of files dealt out so that each file is read by a task of its own."""
    return manifest.repartition(max(1, manifest.count()))
