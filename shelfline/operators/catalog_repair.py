"""Repairs of the catalog table, and the net changes between two of its snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_codec import encode_item
from ..functions.numbers import price_with_tax
from ..schema import ITEM_COLUMNS

FIELDS = [c for c in ITEM_COLUMNS if c != "item_id"]


def find_repairs(catalog: DataFrame) -> DataFrame:
    """One row per catalog row to repair: ``merged`` into the lowest id of exactly its name, which lookups answer
    with, or ``total_corrected`` where a row that stays has a total other than price plus tax."""
    shared = catalog.groupBy(F.col("item_name").alias("_name")).agg(F.min("item_id").alias("_kept"), F.max("item_id").alias("_highest"))
    shared = shared.where(F.col("_kept") < F.col("_highest")).select("_name", "_kept")
    rows = catalog.join(shared, F.col("item_name").eqNullSafe(F.col("_name")), "left")
    total = price_with_tax(F.col("price"), F.col("tax"))
    action = F.when(F.col("item_id") > F.col("_kept"), F.lit("merged")).when(
        ~total.eqNullSafe(F.col("tax_with_price")), F.lit("total_corrected")
    )
    merged = F.col("action") == "merged"
    repairs = rows.select("item_id", action.alias("action"), "_kept", total.alias("_total")).where(F.col("action").isNotNull())
    return repairs.select(
        "item_id",
        "action",
        F.when(merged, F.col("_kept")).otherwise(F.col("item_id")).alias("kept_id"),
        F.when(~merged, F.col("_total")).alias("tax_with_price"),
    )


def apply_repairs(catalog: DataFrame, repairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog after ``repairs``, and the rows that they remove."""
    planned = repairs.select("item_id", "action", F.col("tax_with_price").alias("_total"))
    rows = catalog.select(*ITEM_COLUMNS).join(planned, "item_id", "left")
    total = F.when(F.col("action").isNotNull(), F.col("_total")).otherwise(F.col("tax_with_price"))
    kept = rows.where(~F.col("action").eqNullSafe(F.lit("merged"))).withColumn("tax_with_price", total)
    return kept.select(*ITEM_COLUMNS), rows.where(F.col("action") == "merged").select(*ITEM_COLUMNS)


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """The net changes that turn catalog ``old`` into ``new``, by id: inserted and changed rows with their new
    fields, deleted ones with nulls."""
    before = old.select("item_id", F.struct(*FIELDS).alias("_old"))
    after = new.select("item_id", F.struct(*FIELDS).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(F.col("_new").isNull(), F.lit("deleted"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed"))
    )
    changes = before.join(after, "item_id", "full").withColumn("change", change).where(F.col("change").isNotNull())
    return changes.select("item_id", "change", *[F.col(f"_new.{c}").alias(c) for c in FIELDS])


def change_messages(changes: DataFrame) -> DataFrame:
    """Each change as a topic message: key the id as decimal text, value the item JSON, or null for a deleted item."""
    value = F.when(F.col("change") != "deleted", encode_item())
    return changes.select(F.col("item_id").cast("string").alias("key"), value.alias("value"))


# Reference SQL (DuckDB dialect over tables registered under their names), used by the tests.

REPAIRS_SQL = """
WITH r AS (SELECT *, MIN(item_id) OVER (PARTITION BY item_name) AS kept,
                  CAST(CAST(price AS DOUBLE) + CAST(tax AS DOUBLE) AS FLOAT) AS total FROM item_catalog)
SELECT item_id, CASE WHEN item_id > kept THEN 'merged' ELSE 'total_corrected' END AS action, kept AS kept_id,
       CASE WHEN item_id = kept THEN total END AS tax_with_price
FROM r WHERE item_id > kept OR total IS DISTINCT FROM tax_with_price
"""
