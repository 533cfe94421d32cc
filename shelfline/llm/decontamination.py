"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by size (their number of five-word shingles, in powers of two). For each
size class a document is read in overlapping windows twice as long as the class, so an item and
the window around it are of like size and a MinHash search for containment works even when the
document is a thousand times longer than the item. One equal MinHash value makes a candidate;
every candidate is verified by exact shingle containment.

Defined results: null and empty texts, and items of fewer than five words, match nothing. Rows with
one doc_id count as one document. Items are compared one by one, so equal items all match.
Documents without an id are reported with a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import mix, read_shingles
from shelfline.session import materialize
from shelfline.tables import read_table

HASHES = 40  # finds an item contained at 0.8 in its window with a chance above 0.999
PROBES = 4  # bits of the filter that a MinHash value sets
BITS_PER_KEY = 32  # with these, a window without an item passes the filter with a chance below 0.01
MAX_FILTER_BITS = 28  # the filter takes 32 MB at most; beyond 200,000 items more windows pass it, and none is lost


def _seeds() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _build_filter(item_keys: DataFrame) -> bytes:
    """A Bloom filter of the column ``key``, sized by the number of keys."""
    size = min(MAX_FILTER_BITS, max(16, (item_keys.count() * BITS_PER_KEY - 1).bit_length()))
    low, high = F.col("key").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("key", 32)
    bits = F.explode(F.array(*((low + high * i).bitwiseAND((1 << size) - 1) for i in range(PROBES)))).alias("bit")
    words = item_keys.select(bits).groupBy(F.shiftright("bit", 6).alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (size - 6), "<i8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.tobytes()


def _find_known(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The places in ``keys`` of those that the filter holds."""
    found, mask = np.arange(len(keys)), np.uint64(len(table) * 8 - 1)
    for i in range(PROBES):
        own = keys[found]
        bit = ((own & np.uint64(0xFFFFFFFF)) + (own >> np.uint64(32)) * np.uint64(i)) & mask
        found = found[(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return found


def _long_lists(lists: list[np.ndarray]) -> pa.Array:
    """A column of long lists."""
    offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    flat = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item its size class, MinHash keys and distinct shingles."""
    for batch in batches:
        shingles, counts = read_shingles(batch.column(1).to_pylist(), whole_short=False)
        ids, sizes, keys, sets = [], [], [], []
        for item, own in zip(batch.column(0).to_pylist(), np.split(shingles, np.cumsum(counts)[:-1])):
            if len(own):
                level = (len(own) - 1).bit_length()  # 2^level shingles at most, more than half as many
                least = np.array([(own * s).min() for s in _seeds()], np.uint64)
                ids.append(item)
                sizes.append(level)
                keys.append(mix(least ^ _seeds() ^ np.uint64(level)))
                sets.append(np.unique(own))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), _long_lists(keys), _long_lists(sets)], ["item_id", "level", "keys", "item_set"])


def _window_rows(levels: list[int], known) -> callable:
    """Windows of documents that share a MinHash value with some item, with their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint8)
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                shingles, counts = read_shingles(batch.column(1).to_pylist(), whole_short=False)
                if not len(shingles):
                    continue
                ends = np.cumsum(counts)
                # cells[level]: first shingle and row of each half window of that size class
                cells = {}
                for level in range(min(levels), max(levels) + 1):
                    width = 1 << level
                    per_row = -(-counts // width)
                    row = np.repeat(np.arange(len(counts)), per_row)
                    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
                    cells[level] = ((ends - counts)[row] + nth * width, row)
                hits: dict[tuple[int, int], list[int]] = {}
                for seed in _seeds():
                    least, start = shingles * seed, None
                    for level, (first, row) in cells.items():
                        at = first if start is None else np.searchsorted(start, first)
                        least, start = np.minimum.reduceat(least, at), first
                        if level in levels:
                            pair = least.copy()
                            near = row[1:] == row[:-1]
                            pair[:-1][near] = np.minimum(least[:-1], least[1:])[near]
                            key = mix(pair ^ seed ^ np.uint64(level))
                            for i in _find_known(key, table):
                                hits.setdefault((level, int(i)), []).append(key[i])
                ids, places, keys, sets = [], [], [], []
                doc = batch.column(0).to_pylist()
                for (level, i), own in hits.items():
                    first, row = cells[level][0][i], cells[level][1][i]
                    ids.append(doc[row])
                    places.append(int(first - (ends - counts)[row]) * 64 + level)
                    keys.append(np.array(own, np.uint64))
                    sets.append(np.unique(shingles[first : min(first + (2 << level), ends[row])]))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int64()), _long_lists(keys), _long_lists(sets)], ["doc_id", "place", "keys", "window_set"])

    return run


def find_leaked_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id, containment, shared) where a passage of the document holds at least
    ``containment`` of the item's distinct five-word shingles."""
    spark = docs.sparkSession
    parts = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_rows, "item_id long, level int, keys array<long>, item_set array<long>")
    parts = materialize(parts, "leak-items")
    levels = [r.level for r in parts.select("level").distinct().collect()]  # at most one per power of two
    if not levels:
        return spark.createDataFrame([], "doc_id long, item_id long, containment double, shared int")
    item_keys = parts.select("item_id", F.explode("keys").alias("key")).distinct()
    shared = spark.sparkContext.broadcast(_build_filter(item_keys))
    windows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_window_rows(levels, shared), "doc_id long, place long, keys array<long>, window_set array<long>")
    windows = materialize(windows.withColumn("window", F.monotonically_increasing_id()), "leak-windows")
    pairs = windows.select("window", F.explode("keys").alias("key")).join(item_keys, "key").select("window", "item_id").distinct()
    both = pairs.join(parts.select("item_id", "item_set").distinct(), "item_id").join(windows, "window")
    common = F.size(F.array_intersect("item_set", "window_set"))
    return (
        both.select("doc_id", "item_id", (common / F.size("item_set")).alias("containment"), common.alias("shared"))
        .filter(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"), F.max("shared").alias("shared"))
    )


def remove_leaking_documents(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold an item."""
    leaked = materialize(find_leaked_items(docs, items, containment).select(F.col("doc_id").alias("leaked_id")).distinct(), "leaks")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
