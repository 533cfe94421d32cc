"""Message decoding, the price rule and JSON encoding round trips."""

import math

from pyspark.sql import functions as F

from shelfline.operators import catalog as cat
from shelfline.operators import messages as msg
from shelfline.schema import ENVELOPE_SCHEMA

# Made-up message payloads covering malformed and mistyped JSON.
PAYLOADS = [
    ('{"item_id":1,"price":501,"x":{"a":1}}', True, 1, 501.0, False),
    ('{"item_id":1,"price":500.00001}', True, 1, 500.0, False),
    ('{"item_id":1,"price":"600"}', True, 1, None, True),
    ('{"item_id":"x","price":600}', True, None, 600.0, True),
    ('{"item_id":1,"price":"NaN"}', True, 1, float("nan"), False),
    ('{"item_id":1,"item_name":5,"price":600}', True, 1, 600.0, False),
    ('{"item_id":1,"price":600,', False, None, None, True),
    ("nope", False, None, None, True),
    ('[{"item_id":1,"price":600}]', False, None, None, True),
    ('{"detail":[]}', True, None, None, False),
    ("", False, None, None, False),
    (None, False, None, None, False),
    ('{"item_id":2,"price":"+INF","item_name":{"a":1}}', True, 2, None, True),
]


def _messages(spark, values):
    rows = [(None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    return df.withColumn("key", F.lit(None).cast("binary")).select(*ENVELOPE_SCHEMA.names)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return a == b


def test_decode_edge_payloads(spark):
    out = {r.offset: r for r in msg.decode_messages(_messages(spark, [p[0] for p in PAYLOADS]), keep=["offset"]).collect()}
    for i, (_, decodable, item_id, price, corrupt) in enumerate(PAYLOADS):
        row = out[i]
        assert row.decodable == decodable, PAYLOADS[i]
        assert row.item_id == item_id, PAYLOADS[i]
        assert _same(row.price, price), PAYLOADS[i]
        assert (row.corrupt_record is not None) == corrupt, PAYLOADS[i]
    assert out[5].item_name == "5"
    assert out[12].item_name is None


def test_price_rule(spark):
    decoded = msg.decode_items(_messages(spark, [p[0] for p in PAYLOADS]))
    kept = {r.offset for r in msg.filter_price(decoded).collect()}
    # 501 passes, 500.00001 narrows to 500 and fails, NaN passes, a null id with 600 passes.
    assert kept == {0, 3, 4, 5}


def test_json_encode_round_trip(spark):
    rows = [
        (1, 'quote " and \\ back', None, 1.5, None, None),
        (2, "café 東京", "tab\tnew\nline", float("nan"), 0.15, float("inf")),
        (3, "trailing space ", "", 0.1, 0.2, 0.30000001192092896),
    ]
    catalog = spark.createDataFrame(
        rows, "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT"
    )
    messages = cat.catalog_messages(catalog).select(
        F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("key").cast("bigint").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
    )
    back = {r.item_id: r for r in msg.decode_items(messages).collect()}
    for r in catalog.collect():
        b = back[r.item_id]
        assert b.decodable and b.item_name == r.item_name and b.description == r.description
        for c in ("price", "tax", "tax_with_price"):
            assert _same(getattr(b, c), getattr(r, c))
