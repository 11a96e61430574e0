"""The ledger's SQL views and functions against the reference SQL and the DataFrame operators."""

from __future__ import annotations

import pytest

from mempulse.operators import sql
from mempulse.plans import catalog
from mempulse.sources.tables import read_ledger

from .conftest import scale_dir
from .helpers import assert_same, duck, duck_rows, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_view_row_counts(spark, scale):
    root = scale_dir(scale)
    got = spark_rows(catalog.register_views_job(spark, root))
    assert_same(got, duck_rows(duck(root), sql.load("register_views")))


@pytest.mark.parametrize("scale", SCALES)
def test_function_summaries(spark, scale):
    root = scale_dir(scale)
    got = spark_rows(catalog.register_functions_job(spark, root))
    assert_same(got, duck_rows(duck(root), sql.load("register_functions")))


@pytest.mark.parametrize("scale", SCALES)
def test_histogram_function_per_kind(spark, scale):
    root = scale_dir(scale)
    ledger = read_ledger(spark, root)
    catalog.register_views(spark, ledger)
    catalog.register_functions(spark)
    kinds = [r.kind for r in ledger.txs.select("kind").distinct().collect() if r.kind is not None]
    got = []
    for k in kinds:
        got += spark_rows(spark.sql(f"SELECT * FROM conf_time_histogram('{k}')"))
    assert_same(got, duck_rows(duck(root), sql.load("conf_time_histogram")))


@pytest.mark.parametrize("scale", SCALES)
def test_kind_function_matches_precedence(spark, scale):
    root = scale_dir(scale)
    catalog.register_views(spark, read_ledger(spark, root))
    catalog.register_functions(spark)
    got = spark_rows(spark.sql("SELECT DISTINCT txid, kind(txid) FROM txs"))
    want = duck_rows(duck(root), f"SELECT DISTINCT * FROM ({sql.load('dominant_kind')})")
    assert_same(got, want)


def test_unknown_kind_gives_empty_summary(spark):
    root = scale_dir("sf0.001")
    catalog.register_views(spark, read_ledger(spark, root))
    catalog.register_functions(spark)
    row = spark.sql("SELECT * FROM conf_time_stats('no-such-kind')").collect()
    assert [tuple(r) for r in row] == [("no-such-kind", None, 0, 0, 0)]
    assert spark.sql("SELECT max_conftime('no-such-kind')").collect()[0][0] is None
    assert spark.sql("SELECT * FROM conf_time_histogram('no-such-kind')").count() == 0
