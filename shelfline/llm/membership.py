"""Sorts out rows that surely are not on a list of ids, without shuffling them.

The ids set bits in a table of fixed size, 8 MB however many they are, which every task gets. Rows whose
bit is not set need no join, so long texts that a join would not match stay where they are. A full table
sorts out less but never a listed row; the caller's join decides about the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
PART = 1 << 15  # bits in one value of Spark's bitmap functions


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key.cast("long")), F.lit(BITS))


def split_by_membership(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the only column of ``ids``, and those where it can't be.

    Together they are all rows; a null key is in one of the two."""
    listed = ids.select(_place(ids[ids.columns[0]]).alias("place"))
    listed = listed.select(F.shiftright("place", 15).alias("part"), (F.col("place") % PART).alias("bit"))
    bits = F.broadcast(listed.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    place = _place(rows[key])
    byte = F.conv(F.hex(F.substring(bits["bits"], (F.shiftright(place % PART, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = (F.shiftright(place, 15) == bits["part"]) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.join(bits, is_set, "left_semi"), rows.join(bits, is_set, "left_anti")
