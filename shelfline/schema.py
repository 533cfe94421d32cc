"""Record layouts shared by every job."""

from pyspark.sql import types as T

# The six columns of an item, in stored order.
ITEM_COLUMNS = ["item_id", "item_name", "description", "price", "tax", "tax_with_price"]

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("tax", T.FloatType()),
        T.StructField("tax_with_price", T.FloatType()),
    ]
)

# The envelope a topic reader delivers for every message.
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

TOPIC = "catalog-items"  # the item topic

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("path_name", T.StringType()),
        T.StructField("list_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("tax", T.StringType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

SERVING_WRITES = (
    "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT, "
    "batch_id BIGINT, batch_time TIMESTAMP"
)

# Limits of the catalog table's columns.
NAME_MAX_CHARS = 50
DESCRIPTION_MAX_CHARS = 250
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Listing price rule of the serving table: keep items priced strictly over this.
PRICE_THRESHOLD = 500.0
