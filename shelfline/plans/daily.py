"""The scheduled day: ingest requests, refresh the serving table from the topic, validate.

The three steps run in that order on shared storage under one work folder: the ingest writes
the next catalog snapshot and publishes the accepted items to the topic; the serving refresh drains that
topic over the existing serving table; validation runs every suite on the new catalog
and appends its results. The result is one row per step with what it produced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_codec import encode_item
from ..sinks.topic import continue_topic
from ..tables import read_table, table_path
from . import catalog_jobs
from . import topic_to_serving as tts


def ingest_and_serve(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, catalog_jobs.Snapshot]:
    """Apply the upsert requests to the catalog, publish the resulting items behind the topic's messages,
    and bring the whole topic into the serving table, written to ``work``/serving-table.

    Both parts of the topic have a checkpoint of their own, so a restart takes no message twice.
    Returns the published items and the catalog's next snapshot."""
    catalog = read_table(spark, data_dir, "item_catalog")
    requests = read_table(spark, data_dir, "item_requests")
    published = catalog_jobs.ingest_upserts(spark, catalog, requests, f"{work}/ingest")
    messages = published.select(F.col("item_id").cast("string").alias("key"), encode_item().alias("value"), "seq")
    continue_topic(read_table(spark, data_dir, "item_messages"), messages, f"{work}/topic")
    for name, source in (("earlier", table_path(data_dir, "item_messages")), ("published", f"{work}/topic")):
        log = tts.run_topic_to_serving(spark, f"{work}/serving", f"{work}/checkpoint-{name}", source_path=source)
    serving = tts.resume_over(read_table(spark, data_dir, "serving_writes"), log)
    serving.write.mode("overwrite").parquet(f"{work}/serving-table")
    return published, catalog_jobs.Snapshot(f"{work}/ingest/snapshot")


def run_day(spark: SparkSession, data_dir: str, work: str, run_time: datetime | None = None) -> DataFrame:
    published, snapshot = ingest_and_serve(spark, data_dir, work)
    results = catalog_jobs.quality_run(
        spark, snapshot.rows(spark), read_table(spark, data_dir, "rule_suites"), f"{work}/quality", run_time
    )
    failed = results.where("NOT success").count()
    rows = [
        ("ingest", "published_items", published.count()),
        ("ingest", "catalog_rows", snapshot.rows(spark).count()),
        ("serving_refresh", "serving_rows", spark.read.parquet(f"{work}/serving-table").count()),
        ("validation", "rules_run", results.count()),
        ("validation", "rules_failed", failed),
    ]
    return spark.createDataFrame(rows, "step STRING, measure STRING, value BIGINT")
