"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A window partitioned by the key alone sends a whole key to one task. Here every key is cut
into buckets of consecutive ``order`` values (``order // width``), so a bucket holds at most
``width`` rows when ``order`` is unique per key. Each bucket is scanned on its own, and the
value carried in from earlier buckets comes from a window over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def _join_buckets(data: DataFrame, buckets: DataFrame, keys: list[str], b: str) -> DataFrame:
    """Left join per (keys, bucket), treating null keys as equal."""
    renamed = buckets.select(*[F.col(k).alias(f"_bk_{k}") for k in keys], *[c for c in buckets.columns if c not in keys])
    cond = [data[k].eqNullSafe(renamed[f"_bk_{k}"]) for k in keys] + [data[b] == renamed[b]]
    joined = data.join(renamed, cond, "left")
    return joined.drop(renamed[b]).drop(*[f"_bk_{k}" for k in keys])


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "max":
        return F.greatest(a, b)
    if how == "min":
        return F.least(a, b)
    if how == "last":
        return F.coalesce(a, b)
    raise ValueError(how)


def _window_agg(how: str, value: Column, w) -> Column:
    if how == "max":
        return F.max(value).over(w)
    if how == "min":
        return F.min(value).over(w)
    return F.last(value, ignorenulls=True).over(w)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str = "max",
    inclusive: bool = False,
    width: int = DEFAULT_WIDTH,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the ``how`` ("max", "min" or "last" non-null) of ``value`` over the rows of
    the same ``keys`` that come earlier in ``order`` (and the row itself when ``inclusive``).

    ``order`` must be integral; rows sharing an ``order`` value are ranked by ``tiebreak``.
    """
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, F.floor(F.col(order) / F.lit(width)))
    ordering = [F.col(order)] + [F.col(c) for c in tiebreak]
    frame_end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*keys, b).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, frame_end)
    data = data.withColumn("_local", _window_agg(how, F.col(value), w_local))

    if how == "last":
        summary = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*ordering)))
    elif how == "max":
        summary = F.max(value)
    else:
        summary = F.min(value)
    buckets = data.groupBy(*keys, b).agg(summary.alias("_bucket_value"))
    w_carry = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, b, _window_agg(how, F.col("_bucket_value"), w_carry).alias("_carry"))
    joined = _join_buckets(data, buckets, keys, b)
    return joined.withColumn(out, _combine(how, F.col("_local"), F.col("_carry"))).drop(b, "_local", "_carry")


def lag_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same keys in ``order`` (null for the first)
    and ``out + '_exists'``: whether a previous row exists. ``order`` must be unique per key."""
    keys = list(keys)
    b = "_bucket"
    data = df.withColumn(b, F.floor(F.col(order) / F.lit(width)))
    w = Window.partitionBy(*keys, b).orderBy(order)
    data = data.withColumn("_rn", F.row_number().over(w)).withColumn("_lagv", F.lag(value).over(w))
    buckets = data.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.col(order)).alias("_last_value"), F.lit(True).alias("_has")
    )
    w_carry = Window.partitionBy(*keys).orderBy(b)
    buckets = buckets.select(
        *keys,
        b,
        F.lag("_last_value").over(w_carry).alias("_carry"),
        F.lag("_has").over(w_carry).alias("_carry_has"),
    )
    joined = _join_buckets(data, buckets, keys, b)
    first_in_bucket = F.col("_rn") == 1
    return (
        joined.withColumn(out, F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_lagv")))
        .withColumn(out + "_exists", F.when(first_in_bucket, F.coalesce(F.col("_carry_has"), F.lit(False))).otherwise(F.lit(True)))
        .drop(b, "_rn", "_lagv", "_carry", "_carry_has")
    )


def dense_ids(
    df: DataFrame,
    order: str,
    out: str,
    base: Column | int = 0,
    width: int = DEFAULT_WIDTH,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = ``base`` + rank of the row by ``order`` (1, 2, 3, ...; ``order`` unique),
    ranked separately within each group of ``partition_by`` when given.

    Rows are ranked within buckets of ``order`` and each bucket is offset by the number of rows
    in earlier buckets, so no single task ranks the whole input.
    """
    b = "_bucket"
    parts = list(partition_by)
    data = df.withColumn(b, F.floor(F.col(order) / F.lit(width)))
    data = data.withColumn("_rank_in_bucket", F.row_number().over(Window.partitionBy(*parts, b).orderBy(order)))
    counts = data.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*parts, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        data.join(counts, on=[*parts, b], how="left")
        .withColumn(out, (base_col + F.col("_before") + F.col("_rank_in_bucket")).cast("bigint"))
        .drop(b, "_rank_in_bucket", "_before")
    )
