"""Loading item files, catalog repair, published changes, salvaged messages and daily prices."""

import json
import re
from datetime import UTC, date, datetime, timedelta

import duckdb
import pytest

from shelfline import queries
from shelfline.operators import catalog_repair, price_history
from shelfline.operators.catalog import duplicate_names, total_mismatches
from shelfline.operators.messages import decode_items
from shelfline.plans import catalog_jobs
from shelfline.schema import ITEM_COLUMNS
from shelfline.tables import read_table

ITEM = "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT"
MESSAGE = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
NAN = float("nan")
START = datetime(2026, 3, 1, tzinfo=UTC)


def rows(df, columns=None):
    return sorted(repr(tuple(r)) for r in df.select(*(columns or df.columns)).collect())


def messages(spark, values):
    """Messages made up for the tests, one a value: (partition, hours after START, value); two of them repeat."""
    made = [(None, json.dumps(v).encode() if isinstance(v, dict) else v, "t", p, n, START + timedelta(hours=h), 0) for n, (p, h, v) in enumerate(values)]
    return spark.createDataFrame(made + made[:2], MESSAGE)


def test_item_lines_replace_and_add_rows(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "a", "old", 5.0, 1.0, 6.0), (2, "b", None, 5.0, None, None)], ITEM)
    lines = [("f2", 1, "1: A ::600:1:9"), ("f1", 9, "1:first:x:1:1:2"), ("f1", 1, "7:a:new:2:0:2"), ("f1", 2, "7::no name:2:0:2"),
             ("f1", 3, "8:c:d:x:0:2"), ("f1", 4, "0:zero:d:2:0:2"), ("f1", 1, "7:a:new:2:0:2"), ("f1", 5, "8:" + "n" * 51 + ":d:2:0:2")]
    lines = spark.createDataFrame(lines, "file_name STRING, line_no INT, value STRING")
    snap = catalog_jobs.load_item_lines(spark, catalog, lines, str(tmp_path / "one"))
    expected = [(1, " A ", "", 600.0, 1.0, 9.0), (2, "b", None, 5.0, None, None), (7, "a", "new", 2.0, 0.0, 2.0)]
    assert rows(snap.rows(spark)) == sorted(map(repr, expected))
    assert snap.high_water(spark).first()[0] == 7
    rejected = {(r.file_name, r.line_no): r.reject_reason for r in spark.read.parquet(str(tmp_path / "one/rejected")).collect()}
    assert rejected == {("f1", 2): "name_missing", ("f1", 3): "price_invalid", ("f1", 4): "id_out_of_range", ("f1", 5): "name_too_long"}
    again = catalog_jobs.load_item_lines(spark, snap.rows(spark), lines.orderBy("value"), str(tmp_path / "two"))
    assert rows(again.rows(spark)) == rows(snap.rows(spark))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_repairs_match_sql_and_leave_nothing_to_repair(spark, data_root, size):
    catalog = read_table(spark, f"{data_root}/{size}", "item_catalog")
    repairs = catalog_repair.find_repairs(catalog)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW item_catalog AS SELECT * FROM '{data_root}/{size}/item_catalog.parquet'")
    assert rows(repairs) == sorted(repr(r) for r in con.sql(catalog_repair.REPAIRS_SQL).fetchall())
    repaired, removed = catalog_repair.apply_repairs(catalog, repairs)
    assert duplicate_names(repaired).isEmpty() and total_mismatches(repaired).isEmpty() and catalog_repair.find_repairs(repaired).isEmpty()
    assert {r[0] for r in repaired.select("item_name").collect()} == {r[0] for r in catalog.select("item_name").collect()}
    assert repaired.count() + removed.count() == catalog.count()


def test_rows_of_one_name_merge_into_the_lowest_id(spark):
    catalog = [(3, "a", None, 1.0, 1.0, 1.0), (1, "a", None, 2.0, 0.5, 1.0), (2, "a", None, 3.0, None, None), (4, "A", None, 1.0, None, 7.0),
               (5, "n", None, NAN, 1.0, NAN), (6, "ok", None, 1.0, 1.0, 2.0)]
    repairs = catalog_repair.find_repairs(spark.createDataFrame(catalog, ITEM))
    assert {tuple(r) for r in repairs.collect()} == {(3, "merged", 1, None), (2, "merged", 1, None), (1, "total_corrected", 1, 2.5), (4, "total_corrected", 4, None)}


def test_only_net_changes_count(spark):
    old = [(1, "a", None, 1.0, None, None), (2, "b", None, NAN, 0.0, None), (3, "c", "x", 1.0, None, None)]
    new = [(1, "a", None, 1.0, 0.5, 1.5), (2, "b", None, NAN, -0.0, None), (4, None, None, None, None, None)]
    changes = catalog_repair.changes_between(spark.createDataFrame(old, ITEM), spark.createDataFrame(new, ITEM))
    assert {(r.item_id, r.change) for r in changes.collect()} == {(1, "changed"), (3, "deleted"), (4, "inserted")}
    sent = {r.key: r.value for r in catalog_repair.change_messages(changes).collect()}
    assert sent["3"] is None and json.loads(sent["1"])["tax_with_price"] == 1.5 and json.loads(sent["4"])["item_name"] is None


def test_published_changes_lead_to_the_replayed_catalog(spark, small_dir, tmp_path):
    catalog, requests = read_table(spark, small_dir, "item_catalog"), read_table(spark, small_dir, "item_requests")
    for _ in range(2):  # a retry leaves each message once
        changes = catalog_jobs.publish_changes(spark, catalog, requests, str(tmp_path), "t")
    kept = catalog.join(changes, "item_id", "left_anti").select(*ITEM_COLUMNS)
    after = kept.union(changes.where("change <> 'deleted'").select(*ITEM_COLUMNS))
    assert rows(after) == rows(queries.apply_request_log(spark, small_dir).select(*ITEM_COLUMNS))
    sent = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert sorted(int(r.key) for r in sent) == sorted(r.item_id for r in changes.collect())
    assert sum(r.value is None for r in sent) == changes.where("change = 'deleted'").count()


def test_prices_carry_over_days(spark):
    sent = [(0, 1, {"item_id": 1, "price": 5}), (1, 60, {"item_id": 1, "price": 7}), (0, 50, {"item_id": 1, "price": 6}),
            (0, 49, {"item_id": 2, "price": "NaN"}), (0, 100, b"")]
    got = sorted((r.item_id, r.day, r.price, r.messages) for r in price_history.daily_prices(decode_items(messages(spark, sent))).collect())
    assert got == [(1, date(2026, 3, 1), 5.0, 1), (1, date(2026, 3, 2), 5.0, 0), (1, date(2026, 3, 3), 7.0, 2), (1, date(2026, 3, 4), 7.0, 0), (1, date(2026, 3, 5), 7.0, 0)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_daily_prices_match_sql(spark, data_root, size):
    decoded = queries.decode_items(spark, f"{data_root}/{size}").toArrow()
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("decoded", decoded)
    assert rows(queries.daily_item_prices(spark, f"{data_root}/{size}")) == sorted(repr(r) for r in con.sql(price_history.DAILY_PRICES_SQL).fetchall())
