"""Profiles of item columns, as a basis for new data-quality rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ITEM_SCHEMA

TEXTS = [f.name for f in ITEM_SCHEMA if f.dataType.simpleString() == "string"]


def _cell(column: str):
    """One value as a text that tells different values apart, its number or its length. -0 is 0."""
    value = F.col(column)
    number = F.lit(None).cast("double") if column in TEXTS else value.cast("double")
    length = F.length(value) if column in TEXTS else F.lit(None).cast("int")
    key = value if column in TEXTS or column == "item_id" else value + F.lit(0.0).cast("float")
    return F.struct(F.lit(column).alias("column_name"), key.cast("string").alias("key"), number.alias("number"), length.alias("length"))


def profile_items(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage and item column: counts of rows, nulls, different values and NaN, and the range of
    numbers or of text lengths.

    Equal values are counted before they are shuffled, so a frequent one is one row a task. A stage without rows
    still has a row per column."""
    columns = ITEM_SCHEMA.names
    cells = [rows.select(F.lit(stage).alias("stage"), F.explode(F.array(*map(_cell, columns))).alias("_c")) for stage, rows in stages.items()]
    values = reduce(DataFrame.unionByName, cells).select("stage", "_c.*")
    values = values.groupBy("stage", "column_name", "key").agg(F.count("*").alias("rows"), F.first("number").alias("number"), F.first("length").alias("length"))
    number = F.when(~F.isnan("number"), F.col("number"))
    found = values.groupBy("stage", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_count"),
        F.count("key").alias("distinct_count"),
        F.sum(F.when(F.isnan("number"), F.col("rows"))).alias("nan_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )
    spark = found.sparkSession
    every = spark.createDataFrame([(s, c) for s in stages for c in columns], "stage string, column_name string")
    counts = ["row_count", "null_count", "distinct_count", "nan_count"]
    return every.join(found, ["stage", "column_name"], "left").fillna(0, counts)
