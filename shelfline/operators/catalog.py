"""Catalog table operators: lookups, single-kind mutations and catalog reports.

Requests are set-based: a lookup is a join, "the last request wins" is ``max_by`` over seq,
and new ids are dense ranks over the high-water mark. Every aggregate combines map-side, so
a hot name or id does not gather its requests in one task before reduction.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.json_codec import encode_item
from ..functions.numbers import price_with_tax
from ..schema import ITEM_COLUMNS
from .requests import one_per_seq, validated
from .running import dense_ids

VALUE_COLUMNS = ["description", "price", "tax", "tax_with_price"]


def high_water_mark(catalog: DataFrame) -> DataFrame:
    """One row, ``_hwm``: the highest item id of a catalog (0 when empty)."""
    return catalog.agg(F.coalesce(F.max("item_id"), F.lit(0)).cast("bigint").alias("_hwm"))


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (the row is broadcast)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def request_values() -> list[Column]:
    """Stored values a body request sets: description, FLOAT price and tax, and their total."""
    return [
        F.col("description"),
        F.col("price").cast("float").alias("price"),
        F.col("tax").cast("float").alias("tax"),
        price_with_tax(F.col("price"), F.col("tax")).alias("tax_with_price"),
    ]


def accepted_body(requests: DataFrame, op: str) -> DataFrame:
    """Accepted requests of one body operation with their name and stored values."""
    v = validated(requests).where((F.col("op") == op) & F.col("accepted"))
    return v.select("seq", "name", *request_values())


def lookup_by_id(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every get-by-id request from the catalog: the row with that id, or not found."""
    gets = one_per_seq(requests.where(F.col("op") == "get_by_id").select("seq", "item_id"))
    rows = catalog.select("item_id", F.lit(True).alias("_hit"), *[c for c in ITEM_COLUMNS if c != "item_id"])
    joined = gets.join(rows, "item_id", "left")
    return joined.select(
        "seq", "item_id", F.coalesce("_hit", F.lit(False)).alias("found"), "item_name", *VALUE_COLUMNS
    )


def lowest_id_per_name(catalog: DataFrame) -> DataFrame:
    """Per exact name, the catalog row with the lowest id."""
    first = catalog.groupBy("item_name").agg(F.min_by(F.struct(*ITEM_COLUMNS), F.col("item_id")).alias("_r"))
    return first.select(F.col("_r.*"))


def lookup_by_name(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every get-by-name request with the lowest-id row of exactly that name."""
    gets = one_per_seq(requests.where(F.col("op") == "get_by_name").select("seq", "item_name"))
    rows = lowest_id_per_name(catalog).withColumn("_hit", F.lit(True))
    joined = gets.join(rows, "item_name", "left")
    return joined.select(
        "seq", "item_name", F.coalesce("_hit", F.lit(False)).alias("found"), "item_id", *VALUE_COLUMNS
    )


def insert_items(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Every accepted list request inserted as a new row; the k-th by seq gets id H + k."""
    rows = with_scalar(accepted_body(requests, "insert_list"), high_water_mark(catalog))
    ranked = dense_ids(rows, "seq", "item_id", base=F.col("_hwm"))
    return ranked.select("seq", "item_id", F.col("name").alias("item_name"), *VALUE_COLUMNS)


def insert_if_absent(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """List items whose names the catalog lacks; the first request of each name is inserted."""
    body = accepted_body(requests, "insert_list")
    names = catalog.select(F.col("item_name").alias("name")).distinct()
    first = (
        body.join(names, "name", "left_anti")
        .groupBy("name")
        .agg(F.min_by(F.struct("seq", *VALUE_COLUMNS), F.col("seq")).alias("_r"))
        .select("name", "_r.*")
    )
    ranked = dense_ids(with_scalar(first, high_water_mark(catalog)), "seq", "item_id", base=F.col("_hwm"))
    return ranked.select("seq", "item_id", F.col("name").alias("item_name"), *VALUE_COLUMNS)


def _apply_last_values(catalog: DataFrame, last: DataFrame) -> DataFrame:
    """Rows whose name has a request take that request's values; other rows stay."""
    joined = catalog.join(last.withColumnRenamed("name", "item_name"), "item_name", "left")
    hit = F.col("_r").isNotNull()
    return joined.select(
        "item_id",
        "item_name",
        *[F.when(hit, F.col(f"_r.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )


def update_by_name(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Whole catalog after all accepted updates: each row takes its name's last update."""
    body = accepted_body(requests, "update")
    last = body.groupBy("name").agg(F.max_by(F.struct(*VALUE_COLUMNS), F.col("seq")).alias("_r"))
    catalog = catalog.select(*ITEM_COLUMNS)
    return _apply_last_values(catalog, last)


def upsert_by_name(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Whole catalog after all accepted upserts: known names take their last upsert; each new
    name becomes one row, ranked by its first upsert, with its last upsert's values."""
    body = accepted_body(requests, "upsert")
    per_name = body.groupBy("name").agg(
        F.min("seq").alias("_first_seq"), F.max_by(F.struct(*VALUE_COLUMNS), F.col("seq")).alias("_r")
    )
    catalog = catalog.select(*ITEM_COLUMNS)
    updated = _apply_last_values(catalog, per_name.select("name", "_r"))
    names = catalog.select(F.col("item_name").alias("name")).distinct()
    new = per_name.join(names, "name", "left_anti")
    new = dense_ids(with_scalar(new, high_water_mark(catalog)), "_first_seq", "item_id", base=F.col("_hwm"))
    created = new.select("item_id", F.col("name").alias("item_name"), *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])
    return updated.unionByName(created)


def delete_outcomes(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome of every delete request: the lowest seq naming a catalog id deletes it; later
    requests and unknown ids are not_found; a null id is rejected."""
    deletes = one_per_seq(requests.where(F.col("op") == "delete").select("seq", "item_id"))
    ids = catalog.select("item_id").distinct()
    first = deletes.join(ids, "item_id", "left_semi").groupBy("item_id").agg(F.min("seq").alias("_first"))
    joined = deletes.join(first, "item_id", "left")
    outcome = (
        F.when(F.col("item_id").isNull(), F.lit("rejected"))
        .when(F.col("seq") == F.col("_first"), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
    )
    return joined.select("seq", "item_id", outcome.alias("outcome"))


def surviving_after_deletes(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalog rows whose id no delete request names."""
    deleted = requests.where((F.col("op") == "delete") & F.col("item_id").isNotNull()).select("item_id").distinct()
    return catalog.join(deleted, "item_id", "left_anti")


def price_bands(catalog: DataFrame, low: float = 500.0, high: float = 10000.0) -> DataFrame:
    """Items, price total and untaxed items per price band around the rule bounds."""
    price = F.col("price")
    band = (
        F.when(price.isNull() | F.isnan(price), F.lit("unknown"))
        .when(price <= low, F.lit("at_most_500"))
        .when(price <= high, F.lit("over_500"))
        .otherwise(F.lit("over_10000"))
    )
    banded = catalog.select(band.alias("band"), "price", "tax")
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(
            F.sum(F.when(F.col("band") != "unknown", F.col("price").cast("double"))), F.lit(0.0)
        ).alias("price_total"),
        F.count_if(F.col("tax").isNull()).alias("no_tax"),
    )


def duplicate_names(catalog: DataFrame) -> DataFrame:
    """Exact names held by two or more ids."""
    agg = catalog.groupBy("item_name").agg(
        F.count_distinct("item_id").alias("ids"), F.min("item_id").alias("lowest_id"), F.max("item_id").alias("highest_id")
    )
    return agg.where(F.col("ids") >= 2).select("item_name", F.col("ids").cast("bigint"), "lowest_id", "highest_id")


def _name_key(name: str | None) -> str | None:
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a name: NFC composition, surrounding white space removed, lower case."""
    return names.map(_name_key)


def near_duplicate_names(catalog: DataFrame) -> DataFrame:
    """Names that collide once case, surrounding white space and composition are ignored."""
    names = catalog.select("item_id", "item_name").withColumn("name_key", name_key(F.col("item_name")))
    agg = names.groupBy("name_key").agg(
        F.count_distinct("item_id").alias("ids"),
        F.count_distinct("item_name").alias("spellings"),
        F.min("item_id").alias("lowest_id"),
    )
    return agg.where((F.col("ids") >= 2) & (F.col("spellings") >= 2)).select(
        "name_key", F.col("ids").cast("bigint"), F.col("spellings").cast("bigint"), "lowest_id"
    )


def total_mismatches(catalog: DataFrame) -> DataFrame:
    """Rows whose stored total is not price plus tax (for example price times tax)."""
    expected = price_with_tax(F.col("price"), F.col("tax"))
    rows = catalog.select("item_id", "price", "tax", "tax_with_price", expected.alias("expected"))
    twp = F.col("tax_with_price")
    exp = F.col("expected")
    bad = (exp.isNull() & twp.isNotNull()) | (exp.isNotNull() & twp.isNull()) | (
        exp.isNotNull() & twp.isNotNull() & ~exp.eqNullSafe(twp)
    )
    return rows.where(bad)


def catalog_json(catalog: DataFrame) -> DataFrame:
    """Each row as JSON text with exactly the six members; nulls written as JSON null."""
    return catalog.select("item_id", encode_item().alias("json"))


def catalog_messages(catalog: DataFrame) -> DataFrame:
    """Each row as a topic message: key the id as decimal text, value the item JSON."""
    return catalog.select(F.col("item_id").cast("string").alias("key"), encode_item().alias("value"))


# Reference SQL (DuckDB dialect over tables registered under their names), used by the tests.

PRICE_BANDS_SQL = """
SELECT band, COUNT(*) AS items,
       COALESCE(SUM(CASE WHEN band <> 'unknown' THEN CAST(price AS DOUBLE) END), 0.0) AS price_total,
       COUNT(*) FILTER (WHERE tax IS NULL) AS no_tax
FROM (SELECT price, tax,
             CASE WHEN price IS NULL OR isnan(price) THEN 'unknown'
                  WHEN price <= 500 THEN 'at_most_500'
                  WHEN price <= 10000 THEN 'over_500'
                  ELSE 'over_10000' END AS band
      FROM item_catalog) b
GROUP BY band
"""

DUPLICATE_NAMES_SQL = """
SELECT item_name, COUNT(DISTINCT item_id) AS ids, MIN(item_id) AS lowest_id, MAX(item_id) AS highest_id
FROM item_catalog GROUP BY item_name HAVING COUNT(DISTINCT item_id) >= 2
"""

LOOKUP_BY_ID_SQL = """
SELECT g.seq, g.item_id, c.item_id IS NOT NULL AS found, c.item_name, c.description, c.price, c.tax, c.tax_with_price
FROM (SELECT DISTINCT seq, item_id FROM item_requests WHERE op = 'get_by_id') g
LEFT JOIN item_catalog c ON c.item_id = g.item_id
"""

LOOKUP_BY_NAME_SQL = """
SELECT g.seq, g.item_name, c.item_id IS NOT NULL AS found, c.item_id, c.description, c.price, c.tax, c.tax_with_price
FROM (SELECT DISTINCT seq, item_name FROM item_requests WHERE op = 'get_by_name') g
LEFT JOIN (SELECT * FROM item_catalog
           QUALIFY ROW_NUMBER() OVER (PARTITION BY item_name ORDER BY item_id) = 1) c
  ON c.item_name = g.item_name
"""

DELETE_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT seq, item_id FROM item_requests WHERE op = 'delete'),
     f AS (SELECT d.item_id, MIN(d.seq) AS first_seq FROM d JOIN item_catalog c ON c.item_id = d.item_id GROUP BY d.item_id)
SELECT d.seq, d.item_id,
       CASE WHEN d.item_id IS NULL THEN 'rejected' WHEN d.seq = f.first_seq THEN 'deleted' ELSE 'not_found' END AS outcome
FROM d LEFT JOIN f ON f.item_id = d.item_id
"""

TOTAL_MISMATCHES_SQL = """
SELECT item_id, price, tax, tax_with_price, expected FROM (
  SELECT item_id, price, tax, tax_with_price, CAST(CAST(price AS DOUBLE) + CAST(tax AS DOUBLE) AS FLOAT) AS expected
  FROM item_catalog) s
WHERE (expected IS NULL AND tax_with_price IS NOT NULL) OR (expected IS NOT NULL AND tax_with_price IS NULL)
   OR (expected IS NOT NULL AND tax_with_price IS NOT NULL AND expected <> tax_with_price)
"""
