"""Topics, request outputs and catalog tables, on small rows that the tests make up."""

from datetime import datetime

from shelfline import queries
from shelfline.operators.messages import first_deliveries
from shelfline.plans.catalog_jobs import ingest_upserts
from shelfline.schema import ENVELOPE_SCHEMA
from shelfline.sinks.topic import read_published, write_topic
from shelfline.tables import read_table

AT = datetime(2026, 3, 1)


def _messages(spark, rows):
    return spark.createDataFrame([(b"k", v, topic, part, offset, AT, 0) for topic, part, offset, v in rows], ENVELOPE_SCHEMA)


def test_a_retried_ingest_publishes_each_item_once(spark, small_dir, tmp_path):
    catalog, requests = read_table(spark, small_dir, "item_catalog"), read_table(spark, small_dir, "item_requests")
    first = ingest_upserts(spark, catalog, requests.where("seq < 300"), str(tmp_path / "a"), topic_path=str(tmp_path / "topic"))
    published = sorted(r.item_id for r in first.collect())
    for _ in range(2):
        later = ingest_upserts(spark, catalog, requests.where("seq >= 300"), str(tmp_path / "b"), topic_path=str(tmp_path / "topic"))
    keys = sorted(int(r.key) for r in read_published(spark, "items", str(tmp_path / "topic")).collect())
    assert keys == sorted(published + [r.item_id for r in later.collect()]) and published


def test_topics_and_batches_are_kept_apart(spark, tmp_path):
    rows = spark.createDataFrame([("1", "a"), ("2", "b")], "key string, value string")
    for topic, batch in (("t", "1"), ("t", "2"), ("t", "2"), ("u", "1")):
        write_topic(rows, topic, batch, str(tmp_path))
    assert read_published(spark, "t", str(tmp_path)).count() == 4 and read_published(spark, "u", str(tmp_path)).count() == 2


def test_redeliveries_may_change_their_timestamp_type(spark):
    rows = [(b"1", b"a", "t", 0, offset, AT, kind) for offset, kind in ((5, 1), (3, 0), (4, 1))]
    assert [(r.offset, r.timestampType) for r in first_deliveries(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()] == [(3, 0)]


def test_rejected_requests_have_their_own_output(spark, tmp_path):
    from shelfline.plans.catalog_jobs import split_requests
    from shelfline.schema import REQUEST_SCHEMA

    body = lambda seq, op, path, name, price, tax, text="d": (seq, AT, op, path, None, None, name, text, price, tax)
    rows = [
        body(1, "upsert", "p", "n", " 7 ", "+3"), body(1, "upsert", "p", "n", " 7 ", "+3"), body(2, "upsert", "p", None, "1", "1"),
        body(3, "update", None, "x" * 51, "1", "1"), body(4, "update", None, "n", "12,5", "1", "x" * 251), body(5, "insert_list", None, "n", "NaN", None),
        body(6, "insert_list", None, "n", "1e2", None), body(7, "update", None, "n", ".5", "1"), body(8, "update", None, "n", "1", ""),
        (9, AT, "delete", None, None, None, None, None, None, None), (10, AT, "get_by_id", None, None, 4, None, None, None, None), (11, AT, "get_by_name", None, None, None, None, None, None, None),
    ]
    checked = split_requests(spark, spark.createDataFrame(rows, REQUEST_SCHEMA), str(tmp_path))
    assert {r.seq: (r.name, r.price, r.tax) for r in checked.where("accepted").collect()} == {1: ("p", 7.0, 3.0), 10: (None, None, None)}
    assert {r.seq: r.reject_reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()} == {
        2: "name_missing", 3: "name_too_long", 4: "description_too_long", 5: "price_invalid", 6: "tax_missing", 7: "price_invalid",
        8: "tax_invalid", 9: "id_missing", 11: "name_missing"}
    assert checked.count() == 11
