"""Operators over topic messages in the standard envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_codec import decode_item
from ..functions.numbers import in_int32
from ..schema import ENVELOPE_COLUMNS, ITEM_COLUMNS, PRICE_THRESHOLD
from .running import running

MESSAGE_KEY = ["topic", "partition", "offset"]


def one_per_message(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse rows repeated with the same (topic, partition, offset). Such rows are whole
    copies (the same file landing twice), so a plain ``distinct`` collapses them with a hash
    aggregation on the row itself, combined map-side before any shuffle. Projecting ``columns``
    (with the message key) first keeps the scan to the columns a job needs."""
    if columns is not None:
        messages = messages.select(*dict.fromkeys([*MESSAGE_KEY, *columns]))
    return messages.distinct()


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each message value into the six item columns plus ``decodable`` and ``corrupt``.

    The value is read as UTF-8 text; a null, empty, truncated, non-JSON or non-object value
    gives six nulls and ``decodable`` false. Columns listed in ``keep`` are carried through.
    """
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    text = F.col("value").cast("string")
    item = decode_item(text).alias("_item")
    decoded = messages.select(*keep, text.alias("_text"), item)
    return decoded.select(
        *keep,
        F.col("_item.decodable").alias("decodable"),
        *[F.col(f"_item.{c}").alias(c) for c in ITEM_COLUMNS],
        F.when(F.col("_item.corrupt"), F.col("_text")).alias("corrupt_record"),
    )


def decode_items(messages: DataFrame) -> DataFrame:
    """One decoded row per message: partition, offset, timestamp, decodable and the six fields."""
    decoded = decode_messages(one_per_message(messages, ["timestamp", "value"]), keep=["partition", "offset", "timestamp"])
    return decoded.drop("corrupt_record")


def json_decode(messages: DataFrame) -> DataFrame:
    """Decoded fields plus ``corrupt_record``: the raw text of every malformed message."""
    decoded = decode_messages(one_per_message(messages, ["value"]), keep=["partition", "offset"])
    return decoded.drop("decodable")


def price_over(price: Column, threshold: float = PRICE_THRESHOLD) -> Column:
    """The listing price rule on a FLOAT price: strictly greater; null fails, NaN passes."""
    return F.coalesce(price > F.lit(threshold).cast("float"), F.lit(False))


def filter_price(decoded: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Keep decoded rows whose FLOAT price is strictly greater than ``threshold``."""
    return decoded.where(price_over(F.col("price"), threshold))


def project_columns(decoded: DataFrame) -> DataFrame:
    """Name and price of every decodable message."""
    return decoded.where("decodable").select("partition", "offset", "item_name", "price")


def conform_items(decoded: DataFrame) -> DataFrame:
    """Decodable messages shaped to the six fields, flagged when they carry every field a
    published item requires (id, name, price and total present; price and total not NaN)."""
    conforms = (
        F.col("item_id").isNotNull()
        & F.col("item_name").isNotNull()
        & F.col("price").isNotNull()
        & F.col("tax_with_price").isNotNull()
        & ~F.isnan("price")
        & ~F.isnan("tax_with_price")
    )
    return decoded.where("decodable").select(
        "partition", "offset", *ITEM_COLUMNS, F.coalesce(conforms, F.lit(False)).alias("conforms")
    )


def _last_message_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the greatest offset when all its rows share one partition,
    otherwise the greatest (timestamp, partition, offset). Pure aggregation: partial
    aggregates combine map-side, so a hot key does not gather in one task."""
    row = F.struct(*[c for c in df.columns if c not in keys])
    by_offset = F.max_by(row, F.struct("offset", "partition"))
    by_time = F.max_by(row, F.struct("timestamp", "partition", "offset"))
    agg = df.groupBy(*keys).agg(
        by_offset.alias("_by_offset"),
        by_time.alias("_by_time"),
        (F.min("partition") == F.max("partition")).alias("_one_partition"),
    )
    return agg.select(*keys, F.when(F.col("_one_partition"), F.col("_by_offset")).otherwise(F.col("_by_time")).alias("_w")).select(
        *keys, "_w.*"
    )


def keyed_rows(decoded: DataFrame) -> DataFrame:
    """Decodable rows that a keyed serving table can hold: an id in the signed 32-bit range."""
    return decoded.where(F.col("decodable") & F.col("item_id").isNotNull() & in_int32(F.col("item_id")))


def last_item_per_id(decoded: DataFrame) -> DataFrame:
    """The last message of each item id, whole row (nulls included), with its position."""
    cols = ["item_id", "partition", "offset", "timestamp"] + [c for c in ITEM_COLUMNS if c != "item_id"]
    return _last_message_order(decoded.select(*cols), ["item_id"])


def latest_item_per_id(decoded: DataFrame) -> DataFrame:
    """Keyed upsert of every decodable message with a valid id: the last known state per item."""
    last = last_item_per_id(keyed_rows(decoded))
    return last.select(*ITEM_COLUMNS, F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_timestamp"))


def serving_rows(decoded: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Rows of the serving table from decoded messages: filter on price first, then keep the
    last qualifying message per id. Totals are never recomputed."""
    qualifying = filter_price(keyed_rows(decoded), threshold)
    return last_item_per_id(qualifying).select(*ITEM_COLUMNS)


def message_fates(decoded: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """What became of every message: served (its item's row comes from it), replaced by a later
    message, or the first reason why it can't be served."""
    served = last_item_per_id(filter_price(keyed_rows(decoded), threshold))
    served = served.select("partition", "offset", F.lit(True).alias("_served"))
    fate = (
        F.when(~F.col("decodable"), F.lit("not_an_item"))
        .when(F.col("item_id").isNull(), F.lit("id_missing"))
        .when(~in_int32(F.col("item_id")), F.lit("id_out_of_range"))
        .when(F.col("price").isNull(), F.lit("price_missing"))
        .when(~price_over(F.col("price"), threshold), F.lit("price_too_low"))
        .when(F.col("_served"), F.lit("served"))
        .otherwise(F.lit("replaced"))
    )
    return decoded.join(served, ["partition", "offset"], "left").select("partition", "offset", "item_id", "price", fate.alias("fate"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Envelope of every message that is not a redelivery, one row per (topic, partition, offset).

    A redelivery repeats the key, value and timestamp of an earlier offset in the same
    partition. Grouping on those columns keeps the lowest offset of each group, so both
    repeated rows and redeliveries collapse in one aggregation with map-side combining.
    """
    group = [c for c in ENVELOPE_COLUMNS if c not in ("offset", "timestampType")]
    first = F.min(F.struct("offset", "timestampType")).alias("_first")
    return messages.groupBy(*group).agg(first).select("*", "_first.*").select(*ENVELOPE_COLUMNS)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, repeated rows and redelivered messages."""
    per_message = messages.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_message.groupBy("partition").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("messages")
    )
    groups = messages.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.countDistinct("offset").alias("_offsets")
    )
    redeliveries = groups.groupBy("partition").agg(F.sum(F.col("_offsets") - 1).alias("redeliveries"))
    return counts.join(redeliveries, "partition", "left").select(
        "partition",
        F.col("rows").cast("bigint").alias("rows"),
        "messages",
        (F.col("rows") - F.col("messages")).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("redeliveries"), F.lit(0)).cast("bigint").alias("redeliveries"),
    )


def late_messages(messages: DataFrame, width: int | None = None) -> DataFrame:
    """Messages stamped earlier than some message at a lower offset of the same partition,
    with how late they are in microseconds."""
    one = one_per_message(messages, ["timestamp"])
    kwargs = {"width": width} if width else {}
    scanned = running(one, ["topic", "partition"], "offset", "timestamp", "_high", how="max", **kwargs)
    lateness = F.unix_micros(F.col("_high")) - F.unix_micros(F.col("timestamp"))
    return scanned.where(F.col("timestamp") < F.col("_high")).select(
        "partition", "offset", "timestamp", lateness.cast("bigint").alias("lateness_us")
    )


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, offset range, gaps and time range."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        "topic",
        "partition",
        F.col("messages").cast("bigint").alias("messages"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).cast("bigint").alias("gaps"),
        "first_ts",
        "last_ts",
    )


def counts_by_minute(decoded: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Per one-minute window of message time: messages, decodable ones, those over the price
    rule and distinct item ids."""
    window_start = F.window("timestamp", "1 minute").start
    return decoded.groupBy(window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("decodable")).alias("decodable"),
        F.count_if(price_over(F.col("price"), threshold)).alias("over_500"),
        F.count_distinct("item_id").alias("items"),
    )


def top_items(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` item ids with the most messages, ranked by count then smaller id."""
    with_id = decoded.where(F.col("item_id").isNotNull())
    counts = with_id.groupBy("item_id").agg(F.count(F.lit(1)).alias("messages"))
    total = with_id.agg(F.count(F.lit(1)).alias("_total"))
    ranked = counts.orderBy(F.col("messages").desc(), F.col("item_id").asc()).limit(k)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("item_id").asc())))
    # ``total`` is a single row, so it is broadcast under a constant key.
    joined = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return joined.select(
        F.col("rank").cast("int").alias("rank"),
        "item_id",
        "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def distinct_items_estimate(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct non-null item ids (HyperLogLog++, relative error ``rsd``)."""
    return decoded.agg(F.approx_count_distinct("item_id", rsd).cast("bigint").alias("items_estimate"))


def price_quantiles(decoded: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-null, non-NaN prices; each returned price occurs in the
    input and its rank is within n / ``accuracy`` of the exact rank."""
    prices = decoded.where(F.col("price").isNotNull() & ~F.isnan("price"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = prices.agg(F.percentile_approx("price", qs, accuracy).alias("_p"))
    pairs = F.arrays_zip(qs.alias("quantile"), F.col("_p").alias("price"))
    return agg.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("price").cast("float"))


def price_changes(decoded: DataFrame, width: int | None = None) -> DataFrame:
    """Per item: messages, how often the price changed between consecutive messages (ordered
    by partition then offset; null versus a number differs, two nulls or two NaN are equal),
    its first offset and its last price."""
    from .running import lag_value

    rows = decoded.where(F.col("item_id").isNotNull()).select("item_id", "partition", "offset", "price")
    kwargs = {"width": width} if width else {}
    # Offsets are unique within a partition; ordering by (partition, offset) per item is a
    # scan per (item, partition) followed by one step between consecutive partitions.
    scanned = lag_value(rows, ["item_id", "partition"], "offset", "price", "_prev", **kwargs)
    changed = F.when(F.col("_prev_exists"), ~F.col("price").eqNullSafe(F.col("_prev"))).otherwise(F.lit(False))
    per_part = scanned.groupBy("item_id", "partition").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(changed).alias("_changes"),
        F.min("offset").alias("_first_offset"),
        F.min_by("price", "offset").alias("_first_price"),
        F.max_by("price", "offset").alias("_last_price"),
    )
    # Step between partitions: the first price of a partition against the last price of the
    # item's previous partition. One row per (item, partition) here.
    w = Window.partitionBy("item_id").orderBy("partition")
    per_part = per_part.withColumn("_prev_last", F.lag("_last_price").over(w)).withColumn(
        "_has_prev", F.lag("partition").over(w).isNotNull()
    )
    boundary = F.when(F.col("_has_prev"), ~F.col("_first_price").eqNullSafe(F.col("_prev_last"))).otherwise(F.lit(False))
    return per_part.groupBy("item_id").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        (F.sum("_changes") + F.count_if(boundary)).cast("bigint").alias("price_changes"),
        F.min_by("_first_offset", "partition").alias("first_offset"),
        F.max_by("_last_price", "partition").alias("last_price"),
    )


# Reference SQL (DuckDB dialect over tables registered under their names), used by the tests.

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", COUNT(DISTINCT "offset") AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS gaps,
       MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM item_messages GROUP BY topic, "partition"
"""

REDELIVERY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT * FROM item_messages),
     g AS (SELECT "partition", COUNT(*) - 1 AS extra FROM m
           GROUP BY topic, "partition", "key", "value", "timestamp")
SELECT r."partition", r.rows, r.messages, r.rows - r.messages AS repeated_rows, COALESCE(x.redeliveries, 0) AS redeliveries
FROM (SELECT "partition", COUNT(*) AS rows, COUNT(DISTINCT "offset") AS messages FROM item_messages GROUP BY "partition") r
LEFT JOIN (SELECT "partition", SUM(extra) AS redeliveries FROM g GROUP BY "partition") x ON x."partition" = r."partition"
"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", CAST(epoch_us(high) - epoch_us("timestamp") AS BIGINT) AS lateness_us FROM (
  SELECT "partition", "offset", "timestamp",
         MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM item_messages) m) s
WHERE "timestamp" < high
"""
