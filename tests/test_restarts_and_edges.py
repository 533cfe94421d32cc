"""Restarts, retries and edge values, on small rows that the tests make up."""

from datetime import UTC, datetime

from pyspark.sql import functions as F
from shelfline.functions.json_codec import decode_item
from shelfline.functions.numbers import parse_number_text, text_to_int
from shelfline.operators.messages import first_deliveries
from shelfline.plans.catalog_jobs import quality_run
from shelfline.plans.daily_replay import replay_by_day
from shelfline.tables import read_table


def test_text_after_an_object_is_not_an_item(spark):
    texts = ['{"item_id":1,"price":600}', '{"item_id":1} xyz', '{"item_id":1}{}', '{"item_id":1}] }', '{"item_id":1},2] x', ' {"item_id":1} \n', '{"item_id":99999999999999999999,"price":1}', '{"item_id":"99999999999999999999"}', '{"item_id":99999999999999999999,"price":"x"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, value string").select("n", decode_item(F.col("value")).alias("d")).orderBy("n").collect()
    assert [r.d.decodable for r in rows] == [True, False, False, False, False, True, True, True, True]
    assert [r.d.corrupt for r in rows] == [False, True, True, True, True, False, False, True, True]
    assert [r.d.item_id for r in rows] == [1, None, None, None, None, 1, None, None, None]


def test_line_separators_end_no_number(spark):
    rows = spark.createDataFrame([("7",), ("7\u0085",), ("7 ",), (" 7 \n",)], "t string").select(text_to_int(F.col("t")).alias("i"), parse_number_text(F.col("t")).alias("n")).collect()
    assert [r.i for r in rows] == [7, None, None, 7] and [r.n for r in rows] == [7.0, None, None, 7.0]


def test_first_delivery_keeps_the_lowest_offset(spark):
    columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    at = datetime(2026, 3, 1)
    rows = [(b"1", b"a", "t", 0, n, at, 0) for n in (5, 3, 3)] + [(b"1", b"b", "t", 0, 4, at, 0)]
    assert sorted(r.offset for r in first_deliveries(spark.createDataFrame(rows, columns)).collect()) == [3, 4]


def test_retried_validation_leaves_one_row_per_rule(spark, small_dir, tmp_path):
    catalog, suites = read_table(spark, small_dir, "item_catalog"), read_table(spark, small_dir, "rule_suites")
    at = datetime(2026, 3, 5, 12, tzinfo=UTC)
    for _ in range(2):
        rows = quality_run(spark, catalog, suites, f"{tmp_path}/store", at)
    stored = spark.read.parquet(f"{tmp_path}/store")
    assert stored.count() == rows.count() == suites.count()
    assert {r.t for r in stored.select(F.unix_seconds("run_time").alias("t")).collect()} == {int(at.timestamp())}


def test_daily_replay_restarts_and_takes_late_requests(spark, small_dir, tmp_path):
    catalog, requests = read_table(spark, small_dir, "item_catalog"), read_table(spark, small_dir, "item_requests")
    requests = requests.where("received_at < timestamp'2026-03-07'")
    whole = sorted(map(tuple, replay_by_day(spark, catalog, requests, f"{tmp_path}/once").collect()), key=lambda r: r[0])
    parts = [requests.where("received_at < timestamp'2026-03-04' and seq % 9 != 0"), requests.where("received_at < timestamp'2026-03-05'"), requests, requests]
    for part in parts:
        rows = replay_by_day(spark, catalog, part, f"{tmp_path}/steps").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == whole and len(whole) == 6
