"""Hard negatives: rows of another label that score high for an anchor, but below its positives.

A row's score is its inner product with the anchor. Rows are packed by label into R-trees by
sort-tile-recursive: the rows are halved by one component after another, those with the greatest spread
first, until LEAF rows are left. Every node has the least and greatest value of each component, which bound
the scores below it. A best-first queue opens the node with the highest possible score next, leaves out
nodes that can't reach the window of wanted scores, and ends where no node reaches the k-th best score, so
results are exact. How much this prunes depends on the data: with many independent components, boxes are wide.

Anchors are searched in groups against a few trees a task, and each task returns at most k rows a window.

Defined results: rows with a null label or vector, or with null or non-finite components, take no part; nor
do rows without an id. Of rows that repeat an id, the one with the least label and vector counts. Missing
components of shorter vectors count as 0. Equal scores go to the smaller vec_id. Scores beyond 64 bits are not
supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import materialize
from shelfline.tables import read_table

SCALE = 256
LEAF = 128
FANOUT = 8
TREE = 1 << 14  # rows of a tree
TREES = 4  # trees that a task holds
ANCHORS = 1 << 12  # anchors that a task holds
POSITIVES = 5
NEGATIVES = 3
LEAST, MOST = 50, 95  # percent of the positive's score that a negative may have
ANY = 1 << 62  # beyond all scores


class Tree:
    """Rows of one label in packed order, and the boxes of all levels: ``low[0]`` and ``high[0]`` are the leaves'."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf: int = LEAF):
        self.ids, self.rows, self.leaf = ids, rows, leaf
        cut = lambda m, size, by: by.reduceat(m, np.arange(0, len(m), size))
        self.low, self.high = [cut(rows, leaf, np.minimum)], [cut(rows, leaf, np.maximum)]
        while len(self.low[-1]) > 1:
            self.low.append(cut(self.low[-1], FANOUT, np.minimum))
            self.high.append(cut(self.high[-1], FANOUT, np.maximum))


def tile(rows: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order in which rows are packed: halves by one component, their halves by the next, and so on."""
    components = np.argsort(-np.ptp(rows, axis=0), kind="stable")
    parts, depth = [np.arange(len(rows))], 0
    while len(parts[0]) > leaf:
        by = components[depth % len(components)]
        cut = []
        for part in parts:
            part = part[np.argsort(rows[part, by], kind="stable")]
            half = -(-len(part) // (2 * leaf)) * leaf  # whole leaves
            cut += [p for p in (part[:half], part[half:]) if len(p)]
        parts, depth = cut, depth + 1
    return np.concatenate(parts)


def search(trees: list[Tree], query: np.ndarray, window: tuple[int, int], k: int, own: int, scored: dict) -> list[tuple[int, int]]:
    """(-score, id) of the k best rows with scores in ``window``, without the row ``own``.

    ``scored`` keeps the scores of the leaves opened so far, for the query's other windows."""
    least, most = window
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    best: list[tuple[int, int]] = []
    queue = [(-ANY, t, len(tree.low), 0) for t, tree in enumerate(trees)]  # each opens its tree's root
    while queue:
        bound, t, level, node = heappop(queue)
        if len(best) == k and -bound < -best[-1][0]:
            break
        tree = trees[t]
        if level:
            below = slice(node * FANOUT, (node + 1) * FANOUT)
            low, high = tree.low[level - 1][below], tree.high[level - 1][below]
            for child, (lower, upper) in enumerate(zip((low @ up + high @ down).tolist(), (high @ up + low @ down).tolist()), below.start):
                if lower <= most and upper >= least:
                    heappush(queue, (-min(int(upper), most), t, level - 1, child))
            continue
        if (t, node) not in scored:
            rows = slice(node * tree.leaf, (node + 1) * tree.leaf)
            scored[t, node] = tree.ids[rows], (tree.rows[rows] @ query).astype(np.int64)
        ids, scores = scored[t, node]
        floor = max(least, -best[-1][0]) if len(best) == k else least
        inside = (scores >= floor) & (scores <= most) & (ids != own)
        best = sorted([*best, *zip((-scores[inside]).tolist(), ids[inside].tolist())])[:k]
    return best


def _pack(size: int) -> Callable:
    """Trees of up to ``size`` rows of one label; rows come in order of their label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tree(label: int, ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
            rows = np.zeros((len(ids), max(map(len, vectors))), np.int64)
            for row, v in zip(rows, vectors):
                row[: len(v)] = v
            order = tile(rows) if rows.shape[1] else np.arange(len(rows))
            columns = [pa.array([label], pa.int64()), pa.array([np.array(ids, np.int64)[order].tobytes()], pa.binary()), pa.array([rows[order].tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["label", "ids", "vectors"])

        current, ids, vectors = None, [], []
        for batch in batches:
            for label, key, vector in zip(batch.column("label").to_pylist(), batch.column("vec_id").to_pylist(), batch.column("vector")):
                if ids and (label != current or len(ids) == size):
                    yield tree(current, ids, vectors)
                    ids, vectors = [], []
                current = label
                ids.append(key)
                vectors.append(np.asarray(vector.values, np.int64))
        if ids:
            yield tree(current, ids, vectors)

    return run


def _search_trees(k: int, same_label: bool) -> Callable:
    def run(packed: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int, int]] = []
        if len(packed) and len(anchors):
            ids = [np.frombuffer(b, np.int64) for b in packed["ids"]]
            rows = [np.frombuffer(m, np.int64).reshape(len(i), -1) for i, m in zip(ids, packed["vectors"])]
            width = max([r.shape[1] for r in rows] + [len(v) for v in anchors["vector"]])
            widest = lambda values: max((float(np.abs(v).max(initial=0)) for v in values), default=0)
            kind = np.float64 if widest(rows) * widest(anchors["vector"]) * width < 2**53 else np.int64  # floats are exact and faster below 2^53
            trees = [Tree(i, np.pad(r, ((0, 0), (0, width - r.shape[1]))).astype(kind)) for i, r in zip(ids, rows)]
            labels = packed["label"].tolist()
            for own, label, vector, windows in zip(anchors["vec_id"].tolist(), anchors["label"].tolist(), anchors["vector"], anchors["windows"]):
                chosen = [t for t, other in zip(trees, labels) if (other == label) == same_label]
                query = np.pad(np.asarray(vector, np.int64), (0, width - len(vector))).astype(kind)
                scored: dict = {}
                for w in windows:
                    found = search(chosen, query, (w["least"], w["most"]), k, own, scored)
                    out += [(own, w["of"], i, -score) for score, i in found]
        return pd.DataFrame(out, columns=["anchor_id", "of", "vec_id", "score"])

    return run


def pack_trees(rows: DataFrame, size: int = TREE) -> DataFrame:
    """(tree, label, ids, vectors): the ``rows`` (vec_id, label, vector) in R-trees of one label each."""
    by = ["label", F.get("vector", F.lit(0)), "vec_id"]
    packed = rows.repartitionByRange(*by).sortWithinPartitions(*by).select("label", "vec_id", "vector").mapInArrow(_pack(size), "label long, ids binary, vectors binary")
    return materialize(packed.withColumn("tree", F.monotonically_increasing_id()), "vector-trees")


def best_in_windows(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, of, rank, vec_id, score): for each of the ``anchors``' windows, named by ``of``, the k best rows of
    the same label, or of all others."""
    parts, turns = (max(1, -(-df.count() // size)) for df, size in ((trees, TREES), (anchors, ANCHORS)))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = trees.withColumn("part", F.pmod(F.xxhash64("tree"), F.lit(parts))).withColumn("turn", all_of(turns))
    right = anchors.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.lit(turns))).withColumn("part", all_of(parts))
    found = left.groupBy("part", "turn").cogroup(right.groupBy("part", "turn")).applyInPandas(_search_trees(k, same_label), "anchor_id long, of long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, size: int = TREE) -> DataFrame:
    """For each of the ``anchors`` and each of its best ``positives``, the best ``negatives`` among ``rows`` that score
    between LEAST and MOST percent of the positive. Both inputs have (vec_id, label, vector)."""
    trees = pack_trees(rows, size)
    window = lambda of, least, most: F.struct(of.cast("long").alias("of"), least.cast("long").alias("least"), most.cast("long").alias("most"))
    asked = anchors.select("vec_id", F.col("label").cast("long"), "vector", F.array(window(F.lit(0), F.lit(-ANY), F.lit(ANY))).alias("windows"))
    found = materialize(best_in_windows(trees, asked, positives, True), "positives").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    # whole scores s with LEAST * positive <= 100 * s <= MOST * positive
    wanted = window(F.col("positive_id"), -F.floor(-LEAST * score / F.lit(100)), F.floor(MOST * score / F.lit(100)))
    wanted = found.filter(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(wanted).alias("windows"))
    mined = best_in_windows(trees, asked.drop("windows").join(wanted, "vec_id"), negatives, False).withColumnRenamed("of", "positive_id")
    columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return mined.join(found, ["anchor_id", "positive_id"]).select(*columns)


def labelled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with whole components floor(scale * x), of the usable rows of (vec_id, embedding, label)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = embeddings.filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
    rows = usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    return rows.select("vec_id", "row.label", "row.vector")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Every seventh gets the next label, as if it were mislabelled."""
    embeddings = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = materialize(labelled_vectors(embeddings.withColumn("label", label)), "labelled-vectors")
    return mine_hard_negatives(rows, rows.filter("vec_id % 50 = 0"))
