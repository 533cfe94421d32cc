"""Profiles of item columns against plain counts."""

import math

from shelfline import queries
from shelfline.operators.profiles import profile_items
from shelfline.schema import ITEM_COLUMNS, ITEM_SCHEMA
from shelfline.tables import read_table


def _plain(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    text = column in ("item_name", "description")
    nan = 0 if text else sum(math.isnan(v) for v in values)
    numbers = [] if text else [v for v in values if not math.isnan(v)]
    lengths = [len(v) for v in values] if text else []
    ends = [f(x) if x else None for x in ([float(v) for v in numbers], lengths) for f in (min, max)]
    return (len(rows), len(rows) - len(values), len(set(values if text else numbers)) + (nan > 0), nan, *ends)


def test_profiles_equal_plain_counts(spark, odd_dir):
    nan = float("nan")
    made_up = [(2**60, "a ", "", 0.0, nan, nan), (2**60 + 1, "a", None, -0.0, nan, None), (None, "é", "", 2.5, 1.0, None), (None, "é", "", None, 1.0, None)]
    stages = {
        "made up": spark.createDataFrame(made_up, ITEM_SCHEMA),
        "catalog": read_table(spark, odd_dir, "item_catalog").select(*ITEM_COLUMNS),
        "topic": queries.decode_items(spark, odd_dir).select(*ITEM_COLUMNS),
        "empty": spark.createDataFrame([], ITEM_SCHEMA),
    }
    got = {(r.stage, r.column_name): tuple(r)[2:] for r in profile_items(stages).collect()}
    assert got == {(stage, c): _plain(rows.collect(), c) for stage, rows in stages.items() for c in ITEM_COLUMNS}
