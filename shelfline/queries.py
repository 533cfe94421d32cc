"""Named jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``item_catalog``, ``item_requests``,
``item_messages``, ``serving_writes``, ``number_lines``, ``item_lines``, ``rule_suites``,
``validation_history``). Jobs that write (snapshots, serving tables, result stores, stream
state) write under a fresh folder below the session's checkpoint folder and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import catalog as cat
from .operators import lines as ln
from .operators import messages as msg
from .operators import quality as q
from .operators import replay as rp
from .operators import requests as rq
from .operators.price_history import daily_prices
from .operators.profiles import profile_items
from .plans import catalog_jobs as jobs_catalog
from .plans import daily, daily_replay
from .schema import ITEM_COLUMNS, SERVING_WRITES, TOPIC
from .session import materialize, new_work_dir
from .sinks.tables import ensure_catalog_table
from .sinks.topic import read_published, write_topic
from .tables import read_table, read_table_stream, table_path


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_catalog")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_requests")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_messages")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_items(_messages(spark, data_dir))


# Catalog lookups and mutations ------------------------------------------------------------


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every get-by-id request answered from the catalog snapshot."""
    return cat.lookup_by_id(_catalog(spark, data_dir), _requests(spark, data_dir))


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every get-by-name request answered with the lowest-id row of exactly that name."""
    return cat.lookup_by_name(_catalog(spark, data_dir), _requests(spark, data_dir))


def insert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted list request inserted with a new increasing id."""
    return cat.insert_items(_catalog(spark, data_dir), _requests(spark, data_dir))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items whose names the catalog lacks, first occurrence of each name."""
    return cat.insert_if_absent(_catalog(spark, data_dir), _requests(spark, data_dir))


def update_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog after all accepted updates."""
    return cat.update_by_name(_catalog(spark, data_dir), _requests(spark, data_dir))


def upsert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog after all accepted upserts."""
    return cat.upsert_by_name(_catalog(spark, data_dir), _requests(spark, data_dir))


def delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every delete request."""
    return cat.delete_outcomes(_catalog(spark, data_dir), _requests(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's answer to each request when the whole log is replayed in order."""
    return rp.replay(_catalog(spark, data_dir), _requests(spark, data_dir)).outcomes


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed requests per operation and outcome."""
    return rp.outcome_counts(request_outcomes(spark, data_dir))


def bulk_insert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bulk list: inserted, skipped and rejected elements."""
    return rp.bulk_insert_results(request_outcomes(spark, data_dir), _requests(spark, data_dir))


def catalog_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every catalog row over the replayed log, with its seq range."""
    return rp.item_versions(rp.replay(_catalog(spark, data_dir), _requests(spark, data_dir)))


# Catalog reports ----------------------------------------------------------------------------


def catalog_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and price totals per band around the 500 and 10000 rule bounds."""
    return cat.price_bands(_catalog(spark, data_dir))


def duplicate_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact names held by two or more catalog ids."""
    return cat.duplicate_names(_catalog(spark, data_dir))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that collide ignoring case, surrounding white space and composition."""
    return cat.near_duplicate_names(_catalog(spark, data_dir))


def total_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored total is not price plus tax."""
    return cat.total_mismatches(_catalog(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row as JSON text keeping null fields."""
    return cat.catalog_json(_catalog(spark, data_dir))


# Requests -----------------------------------------------------------------------------------


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected requests with parsed numbers and the first reason, each written to an output of its own."""
    return jobs_catalog.split_requests(spark, _requests(spark, data_dir), new_work_dir(spark, "validated-requests"))


def price_with_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored total of every body request: price plus tax."""
    return rq.request_totals(_requests(spark, data_dir))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request numbers narrowed to stored types, overflow flagged."""
    return rq.narrow_types(_requests(spark, data_dir))


def request_rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per operation and reason."""
    return rq.rejections_by_reason(_requests(spark, data_dir))


def request_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and late rows of the request log."""
    return rq.request_log_health(_requests(spark, data_dir))


# Lines --------------------------------------------------------------------------------------


def text_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer lines read leniently as 32-bit integers."""
    return ln.integer_lines(read_table(spark, data_dir, "number_lines"))


def number_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number file: line count, integer sum and ignored lines."""
    return ln.number_file_totals(read_table(spark, data_dir, "number_lines"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines cut at every colon."""
    return ln.split_item_lines(read_table(spark, data_dir, "item_lines"))


def parse_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines read as six typed fields, or rejected with a reason."""
    return ln.parse_item_lines(read_table(spark, data_dir, "item_lines"))


def item_line_rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected item lines per file and reason."""
    return ln.line_rejections_by_file(read_table(spark, data_dir, "item_lines"))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed item lines checked against the catalog table's constraints."""
    parsed = materialize(ln.parse_item_lines(read_table(spark, data_dir, "item_lines")), "parsed-lines")
    return ln.enforce_constraints(parsed, _catalog(spark, data_dir))


# Messages -----------------------------------------------------------------------------------


def decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages decoded into six typed item columns."""
    return _decoded(spark, data_dir)


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with the raw text of malformed ones."""
    return msg.json_decode(_messages(spark, data_dir))


def filter_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages priced strictly over 500."""
    return msg.filter_price(_decoded(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and price of every decodable message."""
    return msg.project_columns(_decoded(spark, data_dir))


def conform_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable messages shaped to the item fields, flagged when publishable."""
    return msg.conform_items(_decoded(spark, data_dir))


def latest_item_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known state of each item on the topic, without the price rule."""
    return msg.latest_item_per_id(_decoded(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic without repeated rows and redeliveries."""
    return msg.first_deliveries(_messages(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: repeated rows and redelivered messages."""
    return msg.redelivery_report(_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message before them in their partition."""
    return msg.late_messages(_messages(spark, data_dir))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offset range, gaps and time range."""
    return msg.partition_offset_summary(_messages(spark, data_dir))


def message_counts_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of message time: messages, decodable, over 500 and distinct items."""
    return msg.counts_by_minute(_decoded(spark, data_dir))


def top_items_by_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the most messages."""
    return msg.top_items(_decoded(spark, data_dir), 10)


def distinct_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct item ids on the topic."""
    return msg.distinct_items_estimate(_decoded(spark, data_dir))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message prices."""
    return msg.price_quantiles(_decoded(spark, data_dir))


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: price changes between consecutive messages and the last price."""
    return msg.price_changes(_decoded(spark, data_dir))


def daily_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each item cost at the end of every day, carried over days without messages."""
    return daily_prices(_decoded(spark, data_dir))


def message_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message: served, replaced by a later one, or why it was dropped."""
    return msg.message_fates(_decoded(spark, data_dir))


def publish_catalog_messages_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row as a keyed JSON message (not yet written)."""
    return cat.catalog_messages(_catalog(spark, data_dir))


# Serving table ------------------------------------------------------------------------------


# Data quality -------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule: catalog descriptions are present."""
    return q.check_not_null(_catalog(spark, data_dir), "description")


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule: 500 < catalog price <= 10000."""
    return q.check_between(_catalog(spark, data_dir), "price", 500.0, 10000.0, True, False)


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of every suite on the catalog in one pass."""
    return q.run_suite(_catalog(spark, data_dir), read_table(spark, data_dir, "rule_suites"))


def suite_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog rows that break each rule."""
    return q.failing_rows(_catalog(spark, data_dir), read_table(spark, data_dir, "rule_suites"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored validation runs with their status."""
    return q.validation_report(read_table(spark, data_dir, "validation_history"), read_table(spark, data_dir, "rule_suites"))


def validation_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per suite and day: passed, failed and incomplete runs."""
    return q.validation_daily_summary(
        read_table(spark, data_dir, "validation_history"), read_table(spark, data_dir, "rule_suites")
    )




# Jobs that write: streams, snapshots, topics and result stores ------------------------------


def publish_catalog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row published to the item topic; the messages read back."""
    work = new_work_dir(spark, "publish")
    write_topic(cat.catalog_messages(_catalog(spark, data_dir)), TOPIC, "catalog", f"{work}/topic")
    return read_published(spark, TOPIC, f"{work}/topic")


def apply_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after the whole ordered request log; snapshot and outcomes are written."""
    work = new_work_dir(spark, "apply-request-log")
    snap, _ = jobs_catalog.apply_request_log(spark, _catalog(spark, data_dir), _requests(spark, data_dir), work)
    return snap.rows(spark)


def delete_by_id_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete outcomes, with the surviving catalog written."""
    work = new_work_dir(spark, "delete-by-id")
    return jobs_catalog.delete_and_store(spark, _catalog(spark, data_dir), _requests(spark, data_dir), work)


def requests_to_catalog_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert requests applied to the catalog and each resulting item published."""
    work = new_work_dir(spark, "ingest")
    return jobs_catalog.ingest_upserts(spark, _catalog(spark, data_dir), _requests(spark, data_dir), work)


def catalog_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule suite run on the catalog, results appended to a result store."""
    work = new_work_dir(spark, "quality-run")
    return jobs_catalog.quality_run(
        spark, _catalog(spark, data_dir), read_table(spark, data_dir, "rule_suites"), f"{work}/results"
    )


def daily_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled day: ingest, serving refresh from the topic, then validation."""
    work = new_work_dir(spark, "daily-refresh")
    return daily.run_day(spark, data_dir, work)


def catalog_replay_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log replayed one day at a time; each day's closing catalog summarised."""
    work = new_work_dir(spark, "replay-by-day")
    return daily_replay.replay_by_day(spark, _catalog(spark, data_dir), _requests(spark, data_dir), work)


def requests_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts applied to the catalog, published to the topic and taken into the serving table."""
    work = new_work_dir(spark, "requests-to-serving")
    daily.ingest_and_serve(spark, data_dir, work)
    return spark.read.parquet(f"{work}/serving-table")


def publish_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item that the replayed request log added, changed or removed, published to the item topic."""
    work = new_work_dir(spark, "publish-changes")
    return jobs_catalog.publish_changes(spark, _catalog(spark, data_dir), _requests(spark, data_dir), work, TOPIC)


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows merged into the row that shares their name, and corrected totals; the repaired catalog is written."""
    return jobs_catalog.repair_catalog(spark, _catalog(spark, data_dir), new_work_dir(spark, "repair-catalog"))


def item_files_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog after loading the landed item lines."""
    work = new_work_dir(spark, "load-item-lines")
    return jobs_catalog.load_item_lines(spark, _catalog(spark, data_dir), read_table(spark, data_dir, "item_lines"), work).rows(spark)
