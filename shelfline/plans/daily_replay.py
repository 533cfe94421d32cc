"""Replaying the request log one UTC day at a time, with a closing snapshot per day.

Each request belongs to the date of its ``received_at``, so a late request joins an earlier
day; days apply in date order and requests within a day in seq order, with one id
high-water mark carried across days. Applying day after day equals one replay of the log
ordered by (date, seq), so the job runs that single replay and derives every day's closing
catalog from the version history: a version belongs to the closing snapshot of each day
from the day it begins up to the day before it ends. Expanding versions into exactly those
days emits only output rows.

Snapshots are written partitioned by day together with each day's high-water mark. A
restart compares each day's number of requests with what was committed. It begins at the earliest
day that is new or got late requests, from the snapshot of the day before, and replaces the days it
replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..operators.replay import item_versions, replay
from ..operators.requests import one_per_seq
from ..operators.running import dense_ids
from ..schema import ITEM_COLUMNS
from ..session import materialize
from ..operators.catalog import high_water_mark, with_scalar

SUMMARY_COLUMNS = ["day", "requests", "items", "price_total", "max_item_id"]
STRIDE = 1 << 40  # requests per day are ranked below this bound


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _replace_days(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by day; days that they hold replace earlier ones, other days stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def replay_by_day(spark: SparkSession, catalog: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Per day with requests: requests, items, price_total and max_item_id of the closing
    catalog. Writes each day's snapshot under ``out_dir/snapshots`` and a summary per day."""
    summary_path = f"{out_dir}/summary"
    start_catalog = catalog.select(*ITEM_COLUMNS)
    start_hwm = high_water_mark(start_catalog)
    reqs = one_per_seq(requests).withColumn("day", utc_day("received_at"))
    if _committed(spark, summary_path):
        done = materialize(spark.read.parquet(summary_path), "replay-days")
        counts = reqs.groupBy("day").agg(F.count_distinct("seq").alias("_now"))
        changed = counts.join(done, "day", "left").where(~F.col("requests").eqNullSafe(F.col("_now")))
        reopened = changed.agg(F.min("day").alias("d")).first().d
        if reopened is None:
            return done.select(*SUMMARY_COLUMNS)
        last = done.where(F.col("day") < F.lit(reopened)).agg(F.max("day").alias("d")).first().d
        reqs = reqs.where(F.col("day") >= F.lit(reopened))
        if last is not None:
            closing = spark.read.parquet(f"{out_dir}/snapshots").where(F.col("day") == F.lit(last))
            start_catalog = materialize(closing.select(*ITEM_COLUMNS), "replay-start")
            start_hwm = done.where(F.col("day") == F.lit(last)).select(F.col("high_water").alias("_hwm"))

    # Calendar days that have requests, indexed in date order (bounded by the calendar span).
    days = reqs.select("day").distinct()
    days = dense_ids(days.withColumn("_d", F.unix_date("day").cast("bigint")), "_d", "day_idx").drop("_d")
    days = days.withColumn("day_idx", F.col("day_idx") - 1)
    ranked = reqs.join(F.broadcast(days), "day")
    ranked = dense_ids(ranked, "seq", "_rank", partition_by=["day_idx"])
    ordered = ranked.withColumn("orig_seq", F.col("seq")).withColumn(
        "seq", F.col("day_idx") * F.lit(STRIDE) + F.col("_rank")
    )

    result = replay(start_catalog, ordered.drop("_rank"), start_hwm)
    versions = item_versions(result)
    n_days = days.agg(F.count(F.lit(1)).alias("n"))
    first_day = F.when(F.col("valid_from_seq").isNull(), F.lit(0)).otherwise(F.floor(F.col("valid_from_seq") / STRIDE))
    end_day = F.when(F.col("valid_to_seq").isNull(), F.col("n")).otherwise(F.floor(F.col("valid_to_seq") / STRIDE))
    spans = with_scalar(versions, n_days).select(
        *ITEM_COLUMNS, first_day.cast("int").alias("_from"), end_day.cast("int").alias("_to")
    ).where(F.col("_to") > F.col("_from"))
    daily = spans.select(*ITEM_COLUMNS, F.explode(F.sequence("_from", F.col("_to") - 1)).alias("day_idx"))
    snapshots = daily.join(F.broadcast(days), "day_idx").drop("day_idx")
    _replace_days(snapshots, f"{out_dir}/snapshots")

    created = result.created_rows.select(F.floor(F.col("c") / STRIDE).cast("bigint").alias("day_idx"))
    issued = days.join(created.groupBy("day_idx").agg(F.count(F.lit(1)).alias("_new")), "day_idx", "left")
    hwm_base = start_hwm.select(F.col("_hwm").alias("_base"))
    cumulative = Window.orderBy("day_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    issued = with_scalar(issued, hwm_base).select(
        "day", "day_idx", (F.col("_base") + F.sum(F.coalesce("_new", F.lit(0))).over(cumulative)).cast("bigint").alias("high_water")
    )
    stored = spark.read.parquet(f"{out_dir}/snapshots").join(days.select("day"), "day", "left_semi")
    per_day = stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast("double")).alias("price_total"),
        F.max("item_id").alias("max_item_id"),
    )
    requests_per_day = reqs.groupBy("day").agg(F.count_distinct("seq").alias("requests"))
    summary = (
        issued.join(requests_per_day, "day", "left")
        .join(per_day, "day", "left")
        .select(
            "day",
            F.col("requests").cast("bigint"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
            "max_item_id",
            "high_water",
        )
    )
    _replace_days(summary, summary_path)
    return spark.read.parquet(summary_path).select(*SUMMARY_COLUMNS)
