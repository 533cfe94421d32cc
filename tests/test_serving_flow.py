"""Serving-table repair, history, message fates and the flow from requests to the serving table."""

from datetime import datetime

from shelfline import queries
from shelfline.operators.messages import message_fates

ITEM = "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT"
NAN = float("nan")


def rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_each_message_has_one_fate(spark):
    t = datetime(2026, 3, 1)
    cases = [(False, None, None), (True, None, 900.0), (True, 2**31, 900.0), (True, 1, None), (True, 1, 500.0),
             (True, 1, 600.0), (True, 1, 700.0), (True, 1, 400.0), (True, 2, NAN)]
    decoded = [(0, i, t, d, item, "n", None, price, None, None) for i, (d, item, price) in enumerate(cases)]
    decoded = spark.createDataFrame(decoded, "partition INT, offset BIGINT, timestamp TIMESTAMP, decodable BOOLEAN, " + ITEM)
    fates = [r.fate for r in message_fates(decoded).orderBy("offset").collect()]
    assert fates == ["not_an_item", "id_missing", "id_out_of_range", "price_missing", "price_too_low",
                     "replaced", "served", "price_too_low", "served"]
