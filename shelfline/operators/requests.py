"""Operators over the request log of the catalog service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_infinite, is_number_text, parse_number_text, price_with_tax, to_int32
from ..schema import DESCRIPTION_MAX_CHARS, NAME_MAX_CHARS
from .running import running

BODY_OPS = ["upsert", "update", "insert_list"]
ID_OPS = ["delete", "get_by_id"]


def one_per_seq(requests: DataFrame) -> DataFrame:
    """Rows equal in ``seq`` are whole copies of one request (the log shipped twice); keep one.
    Project the needed columns (with ``seq``) before calling, so the scan stays narrow."""
    return requests.distinct()


def request_name():
    """The name a request acts on: the path name for an upsert, the body name otherwise."""
    op = F.col("op")
    return (
        F.when(op == "upsert", F.col("path_name"))
        .when(op.isin("update", "insert_list", "get_by_name"), F.col("item_name"))
    )


def reject_reason():
    """First broken rule of a request, or null when it is accepted."""
    op = F.col("op")
    name = request_name()
    body = (
        F.when(name.isNull() | ((op == "upsert") & F.col("item_name").isNull()), F.lit("name_missing"))
        .when(F.char_length(name) > NAME_MAX_CHARS, F.lit("name_too_long"))
        .when(F.coalesce(F.char_length("description") > DESCRIPTION_MAX_CHARS, F.lit(False)), F.lit("description_too_long"))
        .when(~is_number_text(F.col("price")), F.lit("price_invalid"))
        .when(F.col("tax").isNull(), F.lit("tax_missing"))
        .when(~is_number_text(F.col("tax")), F.lit("tax_invalid"))
    )
    return (
        F.when(op.isin(*BODY_OPS), body)
        .when(op.isin(*ID_OPS), F.when(F.col("item_id").isNull(), F.lit("id_missing")))
        .when(op == "get_by_name", F.when(name.isNull(), F.lit("name_missing")))
    )


def validated(requests: DataFrame) -> DataFrame:
    """Every request once per seq with its name, acceptance, reason and parsed numbers, plus
    the columns later steps need (item_id, description, list_id, received_at)."""
    reqs = one_per_seq(requests)
    reason = reject_reason()
    body_ok = F.col("op").isin(*BODY_OPS) & reason.isNull()
    return reqs.select(
        "seq",
        "op",
        request_name().alias("name"),
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        F.when(body_ok, parse_number_text(F.col("price"))).alias("price"),
        F.when(body_ok, parse_number_text(F.col("tax"))).alias("tax"),
        "item_id",
        "description",
        "list_id",
        "received_at",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests split into accepted and rejected, with the first reason and parsed numbers."""
    return validated(requests).select("seq", "op", "name", "accepted", "reject_reason", "price", "tax")


def request_totals(requests: DataFrame) -> DataFrame:
    """Stored total of each body request: price plus tax as 64-bit floats, then FLOAT."""
    v = validated(requests).where(F.col("op").isin(*BODY_OPS))
    return v.select("seq", "price", "tax", price_with_tax(F.col("price"), F.col("tax")).alias("tax_with_price"))


def narrow_types(requests: DataFrame) -> DataFrame:
    """Request numbers narrowed to stored types, with ``ok`` false on FLOAT overflow or an id
    outside the signed 32-bit range."""
    v = validated(requests)
    price_f = F.col("price").cast("float")
    tax_f = F.col("tax").cast("float")
    id_i = to_int32(F.col("item_id"))
    bad = (
        (F.col("price").isNotNull() & is_infinite(price_f))
        | (F.col("tax").isNotNull() & is_infinite(tax_f))
        | (F.col("item_id").isNotNull() & id_i.isNull())
    )
    return v.select("seq", price_f.alias("price_f"), tax_f.alias("tax_f"), id_i.alias("id_i"), (~bad).alias("ok"))


def rejections_by_reason(requests: DataFrame) -> DataFrame:
    """Rejected requests per operation and reason, with their share of that operation."""
    v = validate_requests(requests)
    per_op = v.groupBy("op").agg(F.count(F.lit(1)).alias("_op_requests"))
    rejected = v.where(~F.col("accepted")).groupBy("op", "reject_reason").agg(F.count(F.lit(1)).alias("requests"))
    return rejected.join(per_op, "op").select(
        "op", "reject_reason", "requests", (F.col("requests") / F.col("_op_requests")).alias("share")
    )


def request_log_health(requests: DataFrame, width: int | None = None) -> DataFrame:
    """Repeated rows and late arrivals of the request log, in one summary row."""
    totals = requests.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    once = one_per_seq(requests.select("seq", "received_at")).select(F.lit(0).alias("_all"), "seq", "received_at")
    kwargs = {"width": width} if width else {}
    scanned = running(once, ["_all"], "seq", "received_at", "_high", how="max", **kwargs)
    gap = F.unix_micros("_high") - F.unix_micros("received_at")
    late = scanned.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("received_at") < F.col("_high")).alias("late_requests"),
        F.max(F.when(F.col("received_at") < F.col("_high"), gap)).alias("_max_gap_us"),
    )
    joined = totals.withColumn("_k", F.lit(1)).join(late.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        F.col("rows").cast("bigint"),
        F.col("requests").cast("bigint"),
        (F.col("rows") - F.col("requests")).cast("bigint").alias("repeated_rows"),
        F.col("late_requests").cast("bigint"),
        F.coalesce(F.col("_max_gap_us") / F.lit(1e6), F.lit(0.0)).cast("double").alias("max_lateness_seconds"),
        "first_received",
        "last_received",
    )
