"""Ordered replay of the catalog service's request log as set-based Spark operations.

The service applies requests one at a time: updates and upserts touch every row of a name,
list inserts add a name only when it is absent, deletes remove one id, gets read the table.
Replaying that row by row would serialise the whole log. Instead, the replay works per name
on the *times at which the name's state changes*:

* A catalog id dies at the first accepted delete naming it. A catalog name disappears when
  its last id dies (``gone_at``); until then the lowest live id is a step function of seq
  whose steps are the "record lows" of the ids ordered by id.
* While a name is absent, the first accepted upsert or list insert after the moment it
  became absent creates a row with a new id (high-water mark + rank of the creating seq).
* A created row dies at the first delete of its new id after its creation; the name is then
  absent again and the next upsert or list insert creates the next row.

Every step is a join or an aggregation keyed by name or id, or a bucketed ordered scan
(``running``), so hot names are split across tasks. A log whose deletes never name an id
created during the replay is exact after one such pass. Otherwise ids and deletes depend on
each other, and ``creations`` resolves them on a reduced log in a few rounds over all names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ITEM_COLUMNS
from ..session import materialize
from .catalog import VALUE_COLUMNS, high_water_mark, request_values, with_scalar
from .creations import created_and_deleted, first_after
from .requests import validated
from .running import DEFAULT_WIDTH, dense_ids, running

NEVER = 2**63 - 1  # seq bound standing for "never happens"
BEFORE_ALL = -(2**63 - 1)  # seq bound standing for "before every request"

NAME_OPS = ["update", "upsert", "insert_list", "get_by_name"]
CREATING_OPS = ["upsert", "insert_list"]
VALUE_OPS = ["update", "upsert"]


@dataclass
class Replay:
    """Result of a replay: the final table, one outcome per request, the new high-water mark,
    and the row lifetimes behind them (for version histories)."""

    table: DataFrame
    outcomes: DataFrame
    high_water: DataFrame
    catalog_rows: DataFrame
    created_rows: DataFrame
    requests: DataFrame


def _state(live_id) -> F.Column:
    return F.struct(live_id.cast("bigint").alias("live_id"))


def replay(catalog: DataFrame, requests: DataFrame, high_water: DataFrame | None = None, width: int = DEFAULT_WIDTH) -> Replay:
    """Replay the ordered request log on a catalog snapshot.

    ``catalog`` holds the six item columns; ``high_water`` is a one-row DataFrame with
    ``_hwm``, the highest id ever issued (defaults to the catalog's highest id). ``requests``
    is the raw log; copies of one seq count once and rejected requests change nothing.
    """
    v = materialize(validated(requests), "replay-requests")
    acc = v.where("accepted")
    cat = catalog.select(*ITEM_COLUMNS)
    if high_water is None:
        high_water = high_water_mark(cat)
    high_water = materialize(high_water, "replay-high-water")

    deletes = acc.where(F.col("op") == "delete").select("seq", "item_id")
    death = (
        deletes.join(cat.select("item_id"), "item_id", "left_semi").groupBy("item_id").agg(F.min("seq").alias("death"))
    )
    cat_d = materialize(cat.join(death, "item_id", "left"), "replay-catalog")

    names0 = cat_d.groupBy("item_name").agg(
        (F.count_if(F.col("death").isNull()) > 0).alias("survives"), F.max("death").alias("gone_at")
    ).withColumnRenamed("item_name", "name")

    # Lowest live catalog id per name as a step function: id j is the lowest live id from the
    # moment every smaller id of its name has died until it dies itself.
    lows = running(
        cat_d.select(F.col("item_name").alias("name"), "item_id", F.coalesce("death", F.lit(NEVER)).alias("_d")),
        ["name"],
        "item_id",
        "_d",
        "_lo",
        how="max",
        width=width,
    )
    cp_initial = lows.where(F.col("_lo").isNull() | (F.col("_lo") < F.col("_d"))).select(
        "name", F.coalesce("_lo", F.lit(BEFORE_ALL)).alias("at"), _state(F.col("item_id")).alias("state")
    )
    gone = names0.where(~F.col("survives")).select("name", F.col("gone_at").alias("at"))
    cp_gone = gone.select("name", "at", _state(F.lit(None)).alias("state"))

    creators = acc.where(F.col("op").isin(*CREATING_OPS)).select("name", "seq")
    new_names = creators.select("name").distinct().join(names0.select("name"), "name", "left_anti")
    restarts0 = gone.unionByName(new_names.select("name", F.lit(BEFORE_ALL).alias("at")))

    creations = first_after(creators, restarts0, width)
    created = dense_ids(with_scalar(creations, high_water), "c", "new_id", base=F.col("_hwm"), width=width).drop("_hwm")
    created = materialize(created, "replay-created")
    hits = deletes.join(created, deletes["item_id"] == created["new_id"]).where(F.col("seq") > F.col("c"))
    if hits.isEmpty():
        lives = created.withColumn("e", F.lit(None).cast("bigint"))
    else:
        issued = high_water.first()["_hwm"]
        lives = created_and_deleted(creators, deletes, restarts0, issued, width)
        created = lives.drop("e")
    kills = lives.where(F.col("e").isNotNull())

    cp_new = created.select("name", F.col("c").alias("at"), _state(F.col("new_id")).alias("state")).unionByName(
        kills.select("name", F.col("e").alias("at"), _state(F.lit(None)).alias("state"))
    )
    change_points = cp_initial.unionByName(cp_gone).unionByName(cp_new)

    # State of each name just before every request that reads or writes by name.
    probes = acc.where(F.col("op").isin(*NAME_OPS)).select("name", "seq")
    scan = probes.select(
        "name", F.col("seq").alias("_o"), F.lit(None).cast("struct<live_id:bigint>").alias("state"), F.lit(0).alias("_cp")
    ).unionByName(change_points.select("name", F.col("at").alias("_o"), "state", F.lit(1).alias("_cp")))
    before = running(scan, ["name"], "_o", "state", "_before", how="last", width=width, tiebreak=["_cp"])
    before = before.where(F.col("_cp") == 0).select(F.col("_o").alias("seq"), F.col("_before.live_id").alias("_live"))
    before = materialize(before, "replay-state")

    outcomes = _outcomes(v, before, created, kills, cat_d, death)
    table, high = _final_table(acc, cat_d, created, kills, high_water)
    return Replay(table=table, outcomes=outcomes, high_water=high, catalog_rows=cat_d, created_rows=_lifetimes(created, kills), requests=v)


def _lifetimes(created: DataFrame, kills: DataFrame) -> DataFrame:
    """Created rows with their creating seq ``c`` and the seq ``e`` that deleted them (or null)."""
    return created.join(kills.select("c", "e"), "c", "left")


def _outcomes(v: DataFrame, before: DataFrame, created: DataFrame, kills: DataFrame, cat_d: DataFrame, death: DataFrame) -> DataFrame:
    op = F.col("op")
    base = v.select("seq", "op", "accepted", F.col("item_id").alias("_req_id"))
    base = base.join(before, "seq", "left")
    base = base.join(created.select(F.col("c").alias("seq"), F.col("new_id").alias("_created_id")), "seq", "left")
    base = base.join(death.select(F.col("death").alias("seq"), F.col("item_id").alias("_deleted_catalog")), "seq", "left")
    base = base.join(kills.select(F.col("e").alias("seq"), F.col("new_id").alias("_deleted_new")), "seq", "left")

    # get_by_id reads the table as it stands at that seq.
    gets = v.where((op == "get_by_id") & F.col("accepted")).select("seq", "item_id")
    from_catalog = gets.join(cat_d.select("item_id", "death"), "item_id").where(
        F.col("death").isNull() | (F.col("seq") < F.col("death"))
    )
    lives = _lifetimes(created, kills)
    from_new = gets.join(lives.select(F.col("new_id").alias("item_id"), "c", "e"), "item_id").where(
        (F.col("c") < F.col("seq")) & (F.col("e").isNull() | (F.col("seq") < F.col("e")))
    )
    found = from_catalog.select("seq", "item_id").unionByName(from_new.select("seq", "item_id"))
    base = base.join(found.select("seq", F.col("item_id").alias("_found_id")), "seq", "left")

    deleted_id = F.coalesce("_deleted_catalog", "_deleted_new")
    live = F.col("_live")
    creates = F.col("_created_id").isNotNull()
    outcome = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(op == "update", F.when(live.isNotNull(), F.lit("updated")).otherwise(F.lit("not_found")))
        .when(op == "upsert", F.when(creates, F.lit("inserted")).otherwise(F.lit("updated")))
        .when(op == "insert_list", F.when(creates, F.lit("inserted")).otherwise(F.lit("skipped")))
        .when(op == "delete", F.when(deleted_id.isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")))
        .when(op == "get_by_id", F.when(F.col("_found_id").isNotNull(), F.lit("found")).otherwise(F.lit("not_found")))
        .when(op == "get_by_name", F.when(live.isNotNull(), F.lit("found")).otherwise(F.lit("not_found")))
    )
    item_id = (
        F.when(~F.col("accepted"), F.lit(None))
        .when(op.isin("upsert", "insert_list") & creates, F.col("_created_id"))
        .when(op.isin("update", "upsert", "insert_list", "get_by_name"), live)
        .when(op == "delete", deleted_id)
        .when(op == "get_by_id", F.col("_found_id"))
    )
    return base.select("seq", "op", outcome.alias("outcome"), item_id.cast("bigint").alias("item_id"))


def _final_table(acc: DataFrame, cat_d: DataFrame, created: DataFrame, kills: DataFrame, high_water: DataFrame):
    values = acc.where(F.col("op").isin(*VALUE_OPS)).select("name", "seq", *request_values())
    last = values.groupBy("name").agg(F.max_by(F.struct("seq", *VALUE_COLUMNS), F.col("seq")).alias("_lv"))

    survivors = cat_d.where(F.col("death").isNull()).join(
        last.withColumnRenamed("name", "item_name"), "item_name", "left"
    )
    has_last = F.col("_lv").isNotNull()
    survivors = survivors.select(
        "item_id",
        "item_name",
        *[F.when(has_last, F.col(f"_lv.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )

    alive = created.join(kills.select("c"), "c", "left_anti")
    creating = acc.where(F.col("op").isin(*CREATING_OPS)).select(F.col("seq").alias("c"), *request_values())
    alive = alive.join(creating, "c").join(last, "name", "left")
    newer = F.col("_lv").isNotNull() & (F.col("_lv.seq") > F.col("c"))
    born = alive.select(
        F.col("new_id").alias("item_id"),
        F.col("name").alias("item_name"),
        *[F.when(newer, F.col(f"_lv.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )
    table = survivors.unionByName(born)
    issued = created.agg(F.count(F.lit(1)).alias("_issued"))
    high = with_scalar(high_water, issued).select((F.col("_hwm") + F.col("_issued")).cast("bigint").alias("_hwm"))
    return table, high


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Replayed requests per operation and outcome."""
    return outcomes.groupBy("op", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def bulk_insert_results(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per list id: elements, inserted, skipped and rejected; flag lists that inserted nothing."""
    lists = requests.where(F.col("op") == "insert_list").select("seq", "list_id").dropDuplicates(["seq"])
    joined = outcomes.where(F.col("op") == "insert_list").join(lists, "seq")
    agg = joined.groupBy("list_id").agg(
        F.count_distinct("seq").alias("elements"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )
    return agg.select(
        "list_id",
        F.col("elements").cast("bigint"),
        "inserted",
        "skipped",
        "rejected",
        (F.col("inserted") == 0).alias("nothing_inserted"),
    )


def item_versions(result: Replay) -> DataFrame:
    """Version history of every row over the replay: each state with the seq range
    [valid_from_seq, valid_to_seq) in which it held (nulls: before the log / still current).

    A state begins when a row is created, or when an accepted update or upsert of its name
    is applied while the row is alive; it ends at the next such change or at the row's delete.
    """
    acc = result.requests.where("accepted")
    values = acc.where(F.col("op").isin(*VALUE_OPS)).select("name", "seq", *request_values())
    rows_cat = result.catalog_rows.select(
        "item_id", F.col("item_name").alias("name"), F.lit(None).cast("bigint").alias("born"), F.col("death").alias("dies")
    )
    rows_new = result.created_rows.select("new_id", "name", "c", "e").select(
        F.col("new_id").alias("item_id"), "name", F.col("c").alias("born"), F.col("e").alias("dies")
    )
    rows = rows_cat.unionByName(rows_new)
    initial_cat = result.catalog_rows.select(
        "item_id", "item_name", F.lit(None).cast("bigint").alias("valid_from_seq"), F.lit("catalog").alias("change"), *VALUE_COLUMNS
    )
    creating = acc.where(F.col("op").isin(*CREATING_OPS)).select(F.col("seq").alias("c"), "op", *request_values())
    initial_new = result.created_rows.join(creating, "c").select(
        F.col("new_id").alias("item_id"), F.col("name").alias("item_name"), F.col("c").alias("valid_from_seq"),
        F.col("op").alias("change"), *VALUE_COLUMNS
    )
    # An update touches every live catalog row of its name, but at most one created row: the last
    # one created before it, found by an ordered scan.
    updates = values.select("name", "seq")
    on_catalog = updates.join(rows_cat, "name").where(F.col("dies").isNull() | (F.col("seq") < F.col("dies")))
    births = result.created_rows.select(
        "name", F.col("c").alias("seq"), F.struct("new_id", F.coalesce("e", F.lit(NEVER)).alias("dies")).alias("_row")
    )
    scan = updates.withColumn("_row", F.lit(None).cast(births.schema["_row"].dataType)).withColumn("_birth", F.lit(1))
    scan = running(scan.unionByName(births.withColumn("_birth", F.lit(0))), ["name"], "seq", "_row", "_last", how="last", tiebreak=["_birth"])
    # the creating request itself is the row's first version, not an update of it
    on_created = scan.where((F.col("_birth") == 1) & (F.col("seq") < F.col("_last.dies"))).select("seq", F.col("_last.new_id").alias("item_id"))
    on_created = on_created.join(result.created_rows.select(F.col("c").alias("seq")), "seq", "left_anti")
    applied = on_catalog.select("seq", "item_id").unionByName(on_created.select("seq", "item_id")).join(values, "seq").select(
        "item_id", F.col("name").alias("item_name"), F.col("seq").alias("valid_from_seq"), F.lit("update").alias("change"), *VALUE_COLUMNS
    )
    versions = initial_cat.unionByName(initial_new).unionByName(applied)
    ordered = versions.withColumn("_o", F.coalesce("valid_from_seq", F.lit(BEFORE_ALL)))
    # The end of a version is the start of the next one of the same row: a running minimum
    # over the row's versions in descending order, bucketed so a hot row is split.
    nxt = running(
        ordered.withColumn("_neg", -F.col("_o")), ["item_id"], "_neg", "_o", "_next", how="min", width=DEFAULT_WIDTH
    )
    ends = rows.select("item_id", "dies")
    out = nxt.join(ends, "item_id", "left")
    return out.select(
        "item_id",
        "item_name",
        "valid_from_seq",
        F.coalesce("_next", "dies").alias("valid_to_seq"),
        "change",
        *VALUE_COLUMNS,
    )
