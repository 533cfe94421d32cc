"""Data-quality rules and the reference SQL of the jobs that have one."""

import math

import duckdb
import pytest

from shelfline import queries
from shelfline.operators import catalog, lines, messages, quality

DDL = "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT"


def test_between_bounds(spark):
    prices = [500.0, 500.5, 10000.0, 10000.5, None, float("nan")]
    table = spark.createDataFrame([(i, "n", "d", p, 0.1, None) for i, p in enumerate(prices)], DDL)
    row = quality.check_between(table).collect()[0]
    assert (row.element_count, row.missing_count, row.unexpected_count) == (6, 1, 3)
    assert row.unexpected_percent == pytest.approx(60.0) and not row.success


def test_empty_table_succeeds(spark):
    empty = spark.createDataFrame([], DDL)
    nn = quality.check_not_null(empty).collect()[0]
    assert nn.element_count == 0 and nn.unexpected_percent is None and nn.success
    bt = quality.check_between(empty).collect()[0]
    assert bt.unexpected_percent is None and bt.success


def test_failing_rows_match_counts(spark, small_dir):
    suites = spark.read.parquet(f"{small_dir}/rule_suites.parquet")
    table = spark.read.parquet(f"{small_dir}/item_catalog.parquet")
    counts = {(r.suite_name, r.rule_no): r.unexpected_count for r in quality.run_suite(table, suites).collect()}
    failing = quality.failing_rows(table, suites).groupBy("suite_name", "rule_no").count().collect()
    got = {(r.suite_name, r.rule_no): r["count"] for r in failing}
    assert {k: v for k, v in counts.items() if v} == got


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v
