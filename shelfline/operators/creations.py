"""Ids of the rows that a request log creates, when the log also deletes such rows.

A new id depends on how many rows were created before it, and whether an upsert creates a row can depend on the
delete of an id issued shortly before. The log is first reduced to the requests that can matter: the deletes of
ids that it may have issued, and per name the first upsert or list insert between two such deletes. Then all
names are resolved at once, again and again: the deletes found so far say where rows are created, the order of
these gives the ids, and the ids say which deletes hit. What happens at one request depends on earlier ones
only, so every round settles a longer part of the log, and the first round that changes nothing is the answer.
A round settles all chains of create, delete and create again by one step; logs need a few rounds, not one a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .running import dense_ids, running


def first_after(events: DataFrame, restarts: DataFrame, width: int) -> DataFrame:
    """For each restart point (name, at), the smallest event seq of the same name above it."""
    ev = events.select("name", (-F.col("seq")).alias("_o"), F.col("seq").alias("_v"), F.lit(0).alias("_probe"))
    rs = restarts.select("name", (-F.col("at")).alias("_o"), F.lit(None).cast("bigint").alias("_v"), F.lit(1).alias("_probe"))
    scanned = running(ev.unionByName(rs), ["name"], "_o", "_v", "_next", how="last", width=width, tiebreak=["_probe"])
    return scanned.where((F.col("_probe") == 1) & F.col("_next").isNotNull()).select("name", F.col("_next").alias("c")).distinct()


def _relevant(creators: DataFrame, deletes: DataFrame, absent_from: DataFrame, high_water: int, width: int) -> DataFrame:
    """(seq, name, item_id): the creating requests and deletes that decide which rows are created."""
    possible = creators.join(absent_from, "name").where(F.col("seq") > F.col("at")).select("seq", "name")
    events = possible.select("seq", "name", F.lit(None).cast("long").alias("item_id")).unionByName(
        deletes.where(F.col("item_id") > high_water).select("seq", F.lit(None).cast("string").alias("name"), "item_id")
    )
    is_delete = F.col("name").isNull()
    events = running(events.withColumn("_delete", F.when(is_delete, F.col("seq"))), [], "seq", "_delete", "_gap", how="last", width=width)
    first = events.where(~is_delete).groupBy("name", "_gap").agg(F.min("seq").alias("seq"))
    return first.select("seq", "name", F.lit(None).cast("long").alias("item_id")).unionByName(events.where(is_delete).select("seq", "name", "item_id"))


def created_and_deleted(creators: DataFrame, deletes: DataFrame, absent_from: DataFrame, high_water: int, width: int) -> DataFrame:
    """(name, c, new_id, e) of every row the log creates: its creating seq, id, and deleting seq or null.

    ``creators`` (name, seq) and ``deletes`` (seq, item_id) are accepted requests; ``absent_from``
    (name, at) tells from which seq on a name has no row of the starting catalog."""
    events = materialize(_relevant(creators, deletes, absent_from, high_water, width), "replay-events")
    creators, deletes = events.where("name is not null").select("name", "seq"), events.where("name is null").select("seq", "item_id")
    absent_from = materialize(absent_from, "replay-absent")
    hits = absent_from.limit(0)
    while True:
        created = dense_ids(first_after(creators, absent_from.unionByName(hits), width), "c", "new_id", base=high_water, width=width)
        created = materialize(created, "replay-ids")
        ends = created.join(deletes, (created["new_id"] == deletes["item_id"]) & (deletes["seq"] > created["c"])).groupBy("c").agg(F.min("seq").alias("e"))
        lives = materialize(created.join(ends, "c", "left").select("name", "c", "new_id", "e"), "replay-lives")
        found = lives.where("e is not null").select("name", F.col("e").alias("at"))
        if found.exceptAll(hits).isEmpty() and hits.exceptAll(found).isEmpty():
            return lives
        hits = found
