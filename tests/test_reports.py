"""Request, topic, line and serving reports compared with SQL over the same tables.

The SQL reads the raw tables where it can state a job from scratch. Reports on decoded messages, replay outcomes,
parsed lines and stored runs start from those jobs' rows, which other tests check.
"""

from datetime import UTC, datetime
from types import SimpleNamespace

import duckdb
import pytest

from shelfline import queries
from shelfline.operators import catalog, messages

CHECKED = r"""
CREATE VIEW checked AS
WITH r AS (SELECT DISTINCT *, CASE op WHEN 'upsert' THEN path_name WHEN 'update' THEN item_name WHEN 'insert_list' THEN item_name
                                      WHEN 'get_by_name' THEN item_name END AS name,
                  trim(price, E' \t\r\n') AS p, trim(tax, E' \t\r\n') AS t FROM item_requests),
     n AS (SELECT *, op IN ('upsert', 'update', 'insert_list') AS body,
                  regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS price_ok,
                  regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS tax_ok FROM r),
     c AS (SELECT *, CASE WHEN body AND (name IS NULL OR (op = 'upsert' AND item_name IS NULL)) THEN 'name_missing'
                          WHEN body AND length(name) > 50 THEN 'name_too_long'
                          WHEN body AND length(description) > 250 THEN 'description_too_long'
                          WHEN body AND price_ok IS NOT TRUE THEN 'price_invalid'
                          WHEN body AND tax IS NULL THEN 'tax_missing'
                          WHEN body AND NOT tax_ok THEN 'tax_invalid'
                          WHEN op IN ('delete', 'get_by_id') AND item_id IS NULL THEN 'id_missing'
                          WHEN op = 'get_by_name' AND name IS NULL THEN 'name_missing' END AS reject_reason FROM n)
SELECT seq, op, name, item_id, list_id, description, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN body AND reject_reason IS NULL THEN CAST(p AS DOUBLE) END AS price,
       CASE WHEN body AND reject_reason IS NULL THEN CAST(t AS DOUBLE) END AS tax
FROM c
"""


def plain(value):
    if isinstance(value, datetime):
        return (value if value.tzinfo else value.replace(tzinfo=UTC)).timestamp()
    return round(value, 9) if isinstance(value, float) else value


def rows(table):
    return sorted(repr(tuple(map(plain, r))) for r in zip(*(c.to_pylist() for c in table.columns)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("item_catalog", "item_requests", "item_lines", "serving_writes", "validation_history"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    con.sql(CHECKED)
    for name, job in {"decoded": queries.decode_items, "outcomes": queries.request_outcomes, "parsed": queries.parse_item_lines,
                      "stored_runs": queries.validation_report}.items():
        con.register(name, job(spark, folder).toArrow())
    return SimpleNamespace(folder=folder, con=con)


def test_numbers_narrow_to_stored_types(spark, store):
    given = {r[0]: r[1:] for r in store.con.sql("SELECT seq, price, tax, item_id FROM checked").fetchall()}
    got = queries.narrow_types(spark, store.folder).collect()
    assert {r.seq for r in got} == set(given)
    for r in got:
        price, tax, item = given[r.seq]
        in_range = item is None or -(2**31) <= item < 2**31
        assert r.id_i == (item if in_range else None)
        assert r.price_f == (None if price is None else pytest.approx(price, rel=1e-6)) or abs(price) > 3.4e38
        assert r.ok == (in_range and all(x is None or abs(x) < 3.4028236e38 for x in (price, tax)))


def test_estimates_keep_their_error_bounds(spark, store):
    exact, prices = store.con.sql("SELECT COUNT(DISTINCT item_id), list_sort(list(price) FILTER (NOT isnan(price))) FROM decoded").fetchall()[0]
    assert abs(queries.distinct_items_approx(spark, store.folder).first()[0] - exact) <= 0.05 * exact
    for r in queries.price_quantiles_approx(spark, store.folder).collect():
        below, upto = sum(p < r.price for p in prices), sum(p <= r.price for p in prices)
        assert below < upto and below - 0.01 * len(prices) - 1 <= r.quantile * len(prices) <= upto + 0.01 * len(prices) + 1


def test_names_collide_without_case_spaces_and_composition(spark):
    names = ["Café", " café ", "CAFÉ", "tea", "tea", "Mug", "mugs"]
    table = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "item_id BIGINT, item_name STRING")
    assert [tuple(r) for r in catalog.near_duplicate_names(table).collect()] == [("café", 3, 3, 1)]


def test_prices_change_across_buckets_of_offsets(spark):
    prices = [None, None, 1.0, 1.0, float("nan"), float("nan"), 2.0]
    decoded = [(1, 0, n * 3, p) for n, p in enumerate(prices)] + [(1, 1, 0, 2.0), (1, 1, 9, 3.0)]
    decoded = spark.createDataFrame(decoded, "item_id BIGINT, partition INT, offset BIGINT, price FLOAT")
    assert [tuple(r) for r in messages.price_changes(decoded, width=4).collect()] == [(1, 9, 4, 0, 3.0)]
