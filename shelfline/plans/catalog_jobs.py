"""Catalog jobs that write: snapshots with their id high-water mark, outcomes, result stores."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import quality as q
from ..operators.catalog_repair import apply_repairs, change_messages, changes_between, find_repairs
from ..operators.lines import items_to_load, parse_item_lines
from ..operators.replay import Replay, replay
from ..operators.requests import one_per_seq, validate_requests
from ..operators.serving import merge_rows
from ..schema import ITEM_COLUMNS
from ..session import materialize
from ..sinks.topic import write_topic


@dataclass
class Snapshot:
    """A catalog snapshot on storage: its rows and the highest id ever issued."""

    path: str

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/rows")

    def high_water(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/high_water")


def write_snapshot(rows: DataFrame, high_water: DataFrame, path: str) -> Snapshot:
    """Write a catalog snapshot and its high-water mark side by side."""
    rows.select(*ITEM_COLUMNS).write.mode("overwrite").parquet(f"{path}/rows")
    high_water.select(F.col("_hwm").cast("bigint").alias("_hwm")).write.mode("overwrite").parquet(f"{path}/high_water")
    return Snapshot(path)


def apply_request_log(
    spark: SparkSession, catalog: DataFrame, requests: DataFrame, out_dir: str, high_water: DataFrame | None = None
) -> tuple[Snapshot, DataFrame]:
    """Replay the request log on ``catalog`` and write the final snapshot (with its
    high-water mark), one outcome per request and the rejected requests with their reason.
    Returns the snapshot and the outcomes read back."""
    result: Replay = replay(catalog, requests, high_water)
    snap = write_snapshot(result.table, result.high_water, f"{out_dir}/snapshot")
    result.outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    result.requests.where(~F.col("accepted")).select("seq", "op", "name", "reject_reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejected"
    )
    return snap, spark.read.parquet(f"{out_dir}/outcomes")


def split_requests(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Validate requests; the accepted ones and the rejected ones, with their reason, are written to
    ``accepted`` and ``rejected``. Returns both read back."""
    checked = validate_requests(requests)
    for folder, wanted in (("accepted", F.col("accepted")), ("rejected", ~F.col("accepted"))):
        checked.where(wanted).write.mode("overwrite").parquet(f"{out_dir}/{folder}")
    return spark.read.schema(checked.schema).parquet(f"{out_dir}/accepted", f"{out_dir}/rejected")


def delete_and_store(spark: SparkSession, catalog: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Apply delete requests, write the surviving catalog with the unchanged high-water mark
    (deleted ids are never reused), and return the outcome of every delete request."""
    outcomes = cat.delete_outcomes(catalog, requests)
    write_snapshot(cat.surviving_after_deletes(catalog, requests), cat.high_water_mark(catalog), f"{out_dir}/snapshot")
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes")


def ingest_upserts(
    spark: SparkSession,
    catalog: DataFrame,
    requests: DataFrame,
    out_dir: str,
    topic: str = "items",
    topic_path: str | None = None,
    bootstrap_servers: str | None = None,
    high_water: DataFrame | None = None,
) -> DataFrame:
    """Apply upsert requests in seq order and publish the resulting item of each accepted one.

    Writes the next catalog snapshot and the rejected requests, publishes one JSON message per
    accepted upsert keyed by its item id, and returns the published items. Ids come from the
    snapshot's high-water mark and the order of seq alone, so a retried batch assigns the same ids. The
    messages are published under the range of seq that they come from, so a retry repeats none.
    """
    upserts = one_per_seq(requests).where(F.col("op") == "upsert")
    result = replay(catalog, upserts, high_water)
    write_snapshot(result.table, result.high_water, f"{out_dir}/snapshot")
    result.requests.where(~F.col("accepted")).select("seq", "op", "name", "reject_reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejected"
    )
    accepted = result.requests.where("accepted").select("seq", "name", *cat.request_values())
    done = result.outcomes.where(F.col("outcome").isin("inserted", "updated")).select("seq", "item_id")
    items = done.join(accepted, "seq").select(
        "seq", "item_id", F.col("name").alias("item_name"), *[c for c in ITEM_COLUMNS if c not in ("item_id", "item_name")]
    )
    items.write.mode("overwrite").parquet(f"{out_dir}/published_items")
    published = spark.read.parquet(f"{out_dir}/published_items")
    first, last = upserts.agg(F.min("seq"), F.max("seq")).first()
    messages = cat.catalog_messages(published.repartition("item_id").sortWithinPartitions("item_id", "seq"))
    write_topic(messages, topic, f"{first}-{last}", topic_path or f"{out_dir}/topic", bootstrap_servers)
    return published


def publish_changes(
    spark: SparkSession,
    catalog: DataFrame,
    requests: DataFrame,
    out_dir: str,
    topic: str = "items",
    topic_path: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Replay the request log and publish every item that it added, changed or removed, whatever the operation.

    Only the net change counts. A removed item is a message with a null value, which a compacted topic reads as
    a deletion. The batch is named after the log's range of seq, so a retry repeats no message. Returns the changes."""
    snap, _ = apply_request_log(spark, catalog, requests, out_dir)
    changes_between(catalog, snap.rows(spark)).write.mode("overwrite").parquet(f"{out_dir}/changes")
    changes = spark.read.parquet(f"{out_dir}/changes")
    first, last = requests.agg(F.min("seq"), F.max("seq")).first()
    write_topic(change_messages(changes), topic, f"changes-{first}-{last}", topic_path or f"{out_dir}/topic", bootstrap_servers)
    return changes


def repair_catalog(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Merge rows that share a name and correct totals. Writes the repaired snapshot and the removed rows, and
    returns the repairs. Ids of removed rows stay below the high-water mark, so they are never issued again."""
    find_repairs(catalog).write.mode("overwrite").parquet(f"{out_dir}/repairs")
    repairs = spark.read.parquet(f"{out_dir}/repairs")
    repaired, removed = apply_repairs(catalog, repairs)
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed")
    write_snapshot(repaired, cat.high_water_mark(catalog), f"{out_dir}/snapshot")
    return repairs


def load_item_lines(spark: SparkSession, catalog: DataFrame, lines: DataFrame, out_dir: str) -> Snapshot:
    """Load landed item lines into the catalog: a known id's row is replaced whole, a new id is added. Lines that
    don't parse or break a rule are written to ``rejected`` with their reason. Loading them again changes nothing."""
    items, rejected = items_to_load(materialize(parse_item_lines(lines), "parsed-lines"))
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    loaded = materialize(merge_rows(catalog, items), "loaded-catalog")
    return write_snapshot(loaded, cat.high_water_mark(loaded), f"{out_dir}/snapshot")


def validate_stages(
    stages: dict[str, DataFrame], rule_suites: DataFrame, store_path: str, run_time: datetime | None = None
) -> DataFrame:
    """Run every suite on the table of every stage and store the results under the run's name; earlier
    runs stay. A failing suite is a result and stops nothing. Returns this run's rows."""
    run_time = run_time or datetime.now(UTC).replace(microsecond=0)
    parts = [q.run_suite(table, rule_suites).select(F.lit(stage).alias("stage"), "*") for stage, table in stages.items()]
    results = materialize(reduce(DataFrame.unionByName, parts), "stage-results")
    named = results.withColumn("run_name", q.run_name(run_time, F.col("suite_name")))
    store = named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    store.partitionBy("run_name").parquet(store_path)
    return results


def quality_run(
    spark: SparkSession, table: DataFrame, rule_suites: DataFrame, store_path: str, run_time: datetime | None = None
) -> DataFrame:
    """Run every suite on ``table`` in one scan and store one result row per rule under the run's
    name; earlier runs stay, and a retried run replaces its own rows. Returns this run's rows."""
    run_time = run_time or datetime.now(UTC).replace(microsecond=0)
    results = materialize(q.quality_run(table, rule_suites, run_time), "quality-run")
    store = results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    store.partitionBy("run_name").parquet(store_path)
    return results
