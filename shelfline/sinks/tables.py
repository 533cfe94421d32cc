"""Typed tables in Spark's catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ..schema import ITEM_SCHEMA


def ensure_catalog_table(spark: SparkSession, namespace: str, table: str, schema: StructType = ITEM_SCHEMA, location: str | None = None) -> bool:
    """Create the namespace and the table where they are absent; a table that exists keeps its rows.

    ``location`` is the folder of a new namespace. Returns whether the table was created."""
    quoted = lambda *names: ".".join("`" + n.replace("`", "``") + "`" for n in names)
    place = " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}{place}")
    absent = not spark.catalog.tableExists(quoted(namespace, table))
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(namespace, table)} ({columns}) USING parquet")
    return absent
