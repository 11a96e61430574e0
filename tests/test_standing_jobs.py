"""Files that don't fit their table, and the standing refresh. The rows are made up for the tests."""

from __future__ import annotations

import tempfile
import time
from datetime import datetime

import pytest
from mempulse.plans.ingest import ledger_store
from mempulse.sources.tables import SchemaMismatch, read_table
from mempulse.streaming import refresh


@pytest.mark.parametrize("bad_first", [True, False])
def test_one_unfit_file_is_refused(spark, bad_first):
    folder = tempfile.mkdtemp(prefix="run-")
    good, bad = spark.range(3).selectExpr("id", "'x' AS name"), spark.range(3).select("id")
    for name, rows in zip("ab", [bad, good] if bad_first else [good, bad]):
        rows.write.parquet(f"{folder}/{name}")
    with pytest.raises(SchemaMismatch):
        read_table(spark, [f"{folder}/a", f"{folder}/b"], good.schema)
