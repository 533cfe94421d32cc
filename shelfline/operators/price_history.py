"""Daily price history of the items on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from .catalog import with_scalar


def daily_prices(decoded: DataFrame) -> DataFrame:
    """What each item cost at the end of every day, from its first priced message to the topic's last day.

    Messages count at their own time, so a late one can still set the price of an earlier day. Days without
    messages carry the price before them, with ``messages`` 0. Messages are reduced to one row per item and
    day before anything is ordered, so a hot item costs a task no more rows than there are days."""
    last_day = decoded.agg(F.max(utc_day("timestamp")).alias("_last_day"))
    priced = decoded.where(F.col("item_id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    days = priced.groupBy("item_id", utc_day("timestamp").alias("_from")).agg(
        F.max_by("price", F.struct("timestamp", "partition", "offset")).alias("price"), F.count(F.lit(1)).alias("_messages")
    )
    following = F.lead("_from").over(Window.partitionBy("item_id").orderBy("_from"))
    spans = with_scalar(days.withColumn("_next", following), last_day)
    until = F.coalesce(F.date_sub("_next", 1), F.col("_last_day"))
    carried = spans.select("item_id", "price", "_from", "_messages", F.explode(F.sequence("_from", until)).alias("day"))
    messages = F.when(F.col("day") == F.col("_from"), F.col("_messages")).otherwise(F.lit(0))
    return carried.select("item_id", "day", "price", messages.cast("bigint").alias("messages"))


# Reference SQL (DuckDB dialect), used by the tests. ``decoded`` holds the decoded messages.

DAILY_PRICES_SQL = """
WITH priced AS (SELECT *, CAST("timestamp" AS DATE) AS day FROM decoded
                WHERE item_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
     items AS (SELECT item_id, MIN(day) AS first_day FROM priced GROUP BY item_id),
     last AS (SELECT MAX(CAST("timestamp" AS DATE)) AS last_day FROM decoded),
     days AS (SELECT item_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM items, last)
SELECT d.item_id, d.day,
       (SELECT arg_max(p.price, ("timestamp", "partition", "offset")) FROM priced p WHERE p.item_id = d.item_id AND p.day <= d.day) AS price,
       (SELECT COUNT(*) FROM priced p WHERE p.item_id = d.item_id AND p.day = d.day) AS messages
FROM days d
"""
