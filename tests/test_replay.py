"""The set-based replay of the request log against a row-by-row model of the service."""

import datetime
import random

import pyarrow.parquet as pq
import pytest

import sequential_model as model
from shelfline.operators import catalog as cat
from shelfline.operators.replay import item_versions, replay

CATALOG_DDL = "item_id BIGINT, item_name STRING, description STRING, price FLOAT, tax FLOAT, tax_with_price FLOAT"
REQUEST_DDL = (
    "seq BIGINT, received_at TIMESTAMP, op STRING, path_name STRING, list_id BIGINT, item_id BIGINT, "
    "item_name STRING, description STRING, price STRING, tax STRING"
)
T0 = datetime.datetime(2026, 3, 1)


def req(seq, op, name=None, price="10", tax="0.1", item_id=None, path=None, desc="d", list_id=None):
    body = op in ("upsert", "update", "insert_list")
    return dict(
        seq=seq, received_at=T0 + datetime.timedelta(minutes=seq), op=op,
        path_name=(path if path is not None else name) if op == "upsert" else None,
        list_id=list_id, item_id=item_id, item_name=name if op != "delete" and op != "get_by_id" else None,
        description=desc if body else None, price=price if body else None, tax=tax if body else None,
    )


def _check(spark, catalog_rows, request_rows, **options):
    catalog = spark.createDataFrame([tuple(r.values()) for r in catalog_rows], CATALOG_DDL)
    requests = spark.createDataFrame([tuple(r.values()) for r in request_rows], REQUEST_DDL)
    result = replay(catalog, requests, **options)
    table, outcomes, hwm = model.replay(catalog_rows, request_rows)
    got_t = {r.item_id: (r.item_name, r.description, r.price, r.tax, r.tax_with_price) for r in result.table.collect()}
    got_o = {r.seq: (r.op, r.outcome, r.item_id) for r in result.outcomes.collect()}
    assert set(got_t) == set(table)
    for k, row in table.items():
        assert got_t[k][:2] == row[:2]
        assert all(model.same_float(a, b) for a, b in zip(got_t[k][2:], row[2:]))
    assert got_o == outcomes
    assert result.high_water.collect()[0]._hwm == hwm


def item(i, name, price=100.0):
    return dict(item_id=i, item_name=name, description="x", price=model.f32(price), tax=model.f32(0.1),
                tax_with_price=model.f32(price + 0.1))


def test_hand_made_log(spark):
    catalog = [item(1, "a"), item(2, "b"), item(3, "b"), item(5, "c")]
    log = [
        req(1, "update", "b", price="20"),           # both rows of b
        req(2, "upsert", "new", price="30"),         # inserted as 6
        req(3, "upsert", "new", price="31"),         # updated, same id
        req(4, "insert_list", "new", list_id=1),     # skipped
        req(5, "delete", item_id=2),                 # lowest id of b now 3
        req(6, "get_by_name", "b"),
        req(7, "delete", item_id=3),                 # b gone
        req(8, "update", "b"),                       # not found
        req(9, "insert_list", "b", price="40", list_id=2),  # b again, id 7
        req(10, "delete", item_id=5),
        req(11, "delete", item_id=5),                # not found
        req(12, "upsert", "c", price="50"),          # inserted as 8: ids are not reused
        req(13, "update", "a", price="1e2", tax=None),  # rejected: tax missing
        req(14, "update", None),                     # rejected: name missing
        req(15, "get_by_id", item_id=7),
        req(16, "upsert", "p", path="q", price="60"),  # the path name is the name
        req(16, "upsert", "p", path="q", price="60"),  # a copy of one request
    ]
    _check(spark, catalog, log)


def test_delete_of_created_id(spark):
    # Deletes that name ids issued during the replay, so later ids depend on them.
    catalog = [item(1, "a")]
    log = [
        req(1, "upsert", "x"),            # id 2
        req(2, "upsert", "y"),            # id 3
        req(3, "delete", item_id=2),      # deletes x
        req(4, "insert_list", "x"),       # x again: id 4
        req(5, "delete", item_id=4),      # deletes it
        req(6, "upsert", "x", price="9"), # id 5
        req(7, "upsert", "z"),            # id 6
        req(8, "delete", item_id=6),
        req(9, "get_by_id", item_id=5),
        req(10, "delete", item_id=9),     # never issued
        req(11, "get_by_name", "x"),
    ]
    _check(spark, catalog, log)


@pytest.mark.parametrize("names, width", [(1, 65_536), (10, 65_536), (50, 65_536), (10, 25)])
def test_created_rows_deleted_and_created_again(spark, names, width):
    rng = random.Random(names)
    catalog = [item(1, "n0"), item(2, "n0"), item(3, "other")]
    log = []
    for seq in range(1, 12 * names):
        op = rng.choice(["upsert", "upsert", "insert_list", "update", "delete", "delete", "get_by_name", "get_by_id"])
        named = op not in ("delete", "get_by_id")
        log.append(req(seq, op, f"n{rng.randrange(names)}" if named else None, price=str(seq), item_id=None if named else rng.randrange(1, 4 + seq // 3)))
    _check(spark, catalog, log, width=width)


def test_versions_follow_the_live_row(spark):
    catalog = spark.createDataFrame([tuple(item(1, "a").values()), tuple(item(2, "a").values())], CATALOG_DDL)
    log = [req(1, "update", "a"), req(2, "delete", item_id=1), req(3, "update", "a"), req(4, "delete", item_id=2), req(5, "upsert", "a"),
           req(6, "update", "a"), req(7, "delete", item_id=3), req(8, "update", "a"), req(9, "insert_list", "a"), req(10, "upsert", "a")]
    result = replay(catalog, spark.createDataFrame([tuple(r.values()) for r in log], REQUEST_DDL))
    got = {(r.item_id, r.valid_from_seq, r.valid_to_seq, r.change) for r in item_versions(result).collect()}
    assert got == {
        (1, None, 1, "catalog"), (1, 1, 2, "update"), (2, None, 1, "catalog"), (2, 1, 3, "update"), (2, 3, 4, "update"),
        (3, 5, 6, "upsert"), (3, 6, 7, "update"), (4, 9, 10, "insert_list"), (4, 10, None, "update"),
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_model(spark, request, folder):
    d = request.getfixturevalue(folder)
    catalog_rows = pq.read_table(f"{d}/item_catalog.parquet").to_pylist()
    request_rows = pq.read_table(f"{d}/item_requests.parquet").to_pylist()
    _check(spark, catalog_rows, request_rows)


def test_single_kind_mutations(spark):
    catalog = spark.createDataFrame([tuple(item(1, "a").values()), tuple(item(4, "b").values())], CATALOG_DDL)
    log = [req(1, "upsert", "n", price="1"), req(2, "upsert", "n", price="2"), req(3, "update", "a", desc=None),
           req(4, "insert_list", "m", price="3"), req(5, "insert_list", "m", price="4"), req(6, "delete", item_id=4)]
    requests = spark.createDataFrame([tuple(r.values()) for r in log], REQUEST_DDL)
    ups = {r.item_id: r for r in cat.upsert_by_name(catalog, requests).collect()}
    assert ups[5].item_name == "n" and ups[5].price == 2.0 and len(ups) == 3
    upd = {r.item_id: r for r in cat.update_by_name(catalog, requests).collect()}
    assert upd[1].description is None and upd[1].price == 10.0
    ins = cat.insert_if_absent(catalog, requests).collect()
    assert [(r.item_id, r.price) for r in ins] == [(5, 3.0)]
    assert [r.outcome for r in cat.delete_outcomes(catalog, requests).collect()] == ["deleted"]
