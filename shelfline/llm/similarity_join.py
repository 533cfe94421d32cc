"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Texts with equal sets of five-word shingles are collapsed first. Each remaining set is embedded as
tokens (coordinate, MinHash value); random trees choose coordinates to split on, and sets that share
all tokens on a path from root to leaf meet in a small bucket. Several trees are run, until a pair at
the threshold meets with a chance of 0.99 or more. Sets that are linked through buckets form a block,
and every block is compared by brute force on the exact shingle sets, each pair once. Large blocks are
cut into tiles and compared tile by tile, so no task holds more than two tiles.

Defined results: null and empty texts are alone in their class. A text of fewer than five words has
one shingle of all its words. Rows without doc_id are left out; rows with one doc_id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.membership import split_by_membership
from shelfline.llm.words import FACTOR, mix, read_shingles
from shelfline.session import materialize
from shelfline.tables import read_table

COORDINATES = 96  # MinHash values that stand for a set
DEPTH = 7  # tokens that sets must share to meet
TREES = 14
TILE_SETS, TILE_SHINGLES = 1_000, 500_000


def choose_paths() -> list[tuple[int, ...]]:
    """Coordinates on the way to each leaf; a node has 1.25 children on average."""
    rng, leaves = np.random.default_rng(7), []
    for _ in range(TREES):
        level = [tuple([int(rng.integers(COORDINATES))])]
        for _ in range(DEPTH - 1):
            grown = []
            for path in level:
                rest = [c for c in range(COORDINATES) if c not in path]
                grown += [(*path, int(c)) for c in rng.choice(rest, 1 + (rng.random() < 0.25), replace=False)]
            level = grown
        leaves += level
    return leaves


def _path_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each text's shingle set, the set's size, and the set's buckets."""
    seeds = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * FACTOR) | np.uint64(1)
    paths = np.array(choose_paths())
    for whole in batches:
        for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
            shingles, counts = read_shingles(batch.column("text").to_pylist())
            full = np.flatnonzero(counts)
            if not len(full):
                continue
            start = (np.cumsum(counts) - counts)[full]
            tokens = np.stack([np.minimum.reduceat(shingles * s, start) for s in seeds])
            own = np.split(shingles, start[1:])
            sets = [np.unique(s) for s in own]
            ids = np.array([int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0]) for s in sets], np.uint64)
            keys = np.full((len(paths), len(full)), np.uint64(11))
            for step in range(DEPTH):
                keys = mix(keys * FACTOR + tokens[paths[:, step]])
            keys = keys * FACTOR + np.arange(len(paths), dtype=np.uint64)[:, None]
            offsets = pa.array(np.arange(len(full) + 1, dtype=np.int32) * len(paths))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(full)), pa.array(ids.view(np.int64)), pa.array([len(s) for s in sets], pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(keys.T.ravel().view(np.int64)))],
                ["doc_id", "set_id", "size", "buckets"],
            )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shared elements of every pair of sets: frequent elements by matrix products,
    rare ones by listing the few pairs that share them."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, element, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    rare = (df[element] > 1) & (df[element] <= 32)
    order = np.lexsort((owner[rare], element[rare]))
    e, o = element[rare][order], owner[rare][order]
    for k in range(1, min(32, n)):
        same = np.flatnonzero(e[k:] == e[:-k])
        if not len(same):
            break
        common += np.bincount(o[same] * n + o[same + k], minlength=n * n).reshape(n, n)
    common += common.T
    frequent = df > 32
    column = np.cumsum(frequent) - 1
    own = frequent[element]
    row, col = owner[own], column[element[own]]
    for first in range(0, int(frequent.sum()), 4096):
        part = (col >= first) & (col < first + 4096)
        table = np.zeros((n, 4096), np.float32)
        table[row[part], col[part] - first] = 1
        common += table @ table.T
    return common


def _verified_rows(threshold: float) -> callable:
    """For each set of a block's pair of tiles: the linked documents and the least linked set."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shingles, counts = read_shingles(group["text"].tolist())
        sets = [np.unique(s) for s in np.split(shingles, np.cumsum(counts)[:-1])]
        size = np.array([len(s) for s in sets], np.float32)
        common = common_counts(sets)
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if group["i"].iloc[0] != group["j"].iloc[0]:
            tile = group["tile"].to_numpy()
            linked &= tile[:, None] != tile[None, :]
        label = np.arange(len(sets))
        while True:  # least label among neighbours until nothing changes
            least = np.minimum(label, np.where(linked, label[None, :], len(sets)).min(axis=1))
            least = np.minimum(least, least[least])
            if (least == label).all():
                break
            label = least
        ids = group["set_id"].to_numpy()
        return pd.DataFrame({"set_id": ids, "links": linked @ group["copies"].to_numpy(), "root": ids[label]})

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in parts:
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            ends = np.flatnonzero((part[["block", "i", "j"]].to_numpy()[1:] != part[["block", "i", "j"]].to_numpy()[:-1]).any(axis=1)) + 1
            done = [compare(part.iloc[a:b]) for a, b in zip([0, *ends[:-1]], ends)] if len(ends) else []
            rest = part.iloc[ends[-1] if len(ends) else 0 :]
            if done:
                yield pd.concat(done, ignore_index=True)
        if rest is not None and len(rest):
            yield compare(rest)

    return run


def classify_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id, n_links): classes are connected by pairs of texts whose Jaccard similarity is
    at least ``threshold``; class_id is the least doc_id of the class, n_links the number of other
    documents that similar to this one, copies included."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    rows = materialize(docs.mapInArrow(_path_rows, "doc_id long, set_id long, size int, buckets array<long>"), "paths")
    sets = rows.groupBy("set_id").agg(F.min("doc_id").alias("kept_id"), F.count_distinct("doc_id").alias("copies"), F.max("size").alias("size"))
    sets = materialize(sets, "sets")
    # one row of each set gives its buckets
    paths = rows.join(sets.select("set_id", F.col("kept_id").alias("doc_id")), ["set_id", "doc_id"]).select("set_id", F.explode("buckets").alias("bucket"))
    # dealt by bucket once, for both the aggregation and the join
    paths = materialize(paths, "buckets").filter("bucket is not null and set_id is not null").repartition("bucket")
    shared = paths.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low != high")
    edges = paths.join(shared, "bucket").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    blocks = materialize(connected_components(edges).select(F.col("node").alias("set_id"), F.col("root").alias("block")), "blocks")

    members = blocks.join(sets, "set_id")
    tiles = members.groupBy("block").agg(F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("size") / TILE_SHINGLES)).cast("int").alias("tiles"))
    members = members.join(tiles, "block").withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles").cast("int"))
    members = materialize(members, "members")
    possible, _ = split_by_membership(docs, "doc_id", members.select("kept_id"))
    texts = possible.join(members, possible["doc_id"] == members["kept_id"]).dropDuplicates(["doc_id", "set_id"])
    texts = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    texts = texts.select("block", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "set_id", "copies", "text")
    texts = texts.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j")
    verified = materialize(texts.mapInPandas(_verified_rows(threshold), "set_id long, links long, root long"), "verified")

    classes = connected_components(verified.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    known = sets.join(links, "set_id", "left").join(classes, sets["set_id"] == classes["node"], "left")
    known = known.select("set_id", "kept_id", "copies", "links", F.coalesce("root", "set_id").alias("root"))
    least = known.groupBy("root").agg(F.min("kept_id").alias("class_id"))
    known = materialize(known.join(least, "root").select("set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    found = rows.select("doc_id", "set_id").distinct().join(known, "set_id").select("doc_id", "class_id", "n_links")
    alone = docs.select("doc_id").distinct().join(found.select("doc_id"), "doc_id", "left_anti")
    return found.union(alone.select("doc_id", "doc_id", F.lit(0).cast("long")))


def keep_one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with only the document of least id of each class; columns stay as they are."""
    extra = materialize(classify_similar(docs, threshold).filter("doc_id != class_id").select(F.col("doc_id").alias("extra_id")), "copies")
    possible, others = split_by_membership(docs, "doc_id", extra)
    return others.union(possible.join(extra, possible["doc_id"] == extra["extra_id"], "left_anti"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return classify_similar(read_table(spark, data_dir, "documents"))
