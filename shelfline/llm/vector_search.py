"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are quantised to integers and packed by ranges of vec_id into blocks: a forward index (the
matrix) and, for every component, its greatest and least value. For each query the blocks are ordered
by the bound these give, and scored until no further bound reaches the k-th best score, so the result
is exact. Queries are packed too; a task holds one group of queries and a few blocks.

Defined results: vectors that are null, or hold null or non-finite components, take no part. Missing
components of shorter vectors count as 0. Rows that repeat a vec_id count once. Equal scores go to the
smaller vec_id. Scores beyond 64 bits are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import materialize
from shelfline.tables import read_table

BLOCK_ROWS = 1024
BLOCKS = 32  # of vectors that a task holds
QUERIES = 2  # blocks of queries that a task holds
SCALE = 64


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of BLOCK_ROWS rows in order of id: ids and a matrix of 64-bit integers."""

    def block(ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.zeros((len(ids), max(map(len, vectors))), np.int64)
        for row, v in zip(matrix, vectors):
            row[: len(v)] = v
        columns = [[len(ids)], [np.array(ids, np.int64).tobytes()], [matrix.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["n", "ids", "matrix"])

    ids, vectors, last = [], [], None
    for batch in batches:
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key == last:
                continue
            last = key
            ids.append(key)
            vectors.append(np.asarray(vector.values, np.int64))
            if len(ids) == BLOCK_ROWS:
                yield block(ids, vectors)
                ids, vectors = [], []
    if ids:
        yield block(ids, vectors)


def _unpack(blocks: pd.DataFrame, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for n, ids, matrix in zip(blocks["n"], blocks["ids"], blocks["matrix"]):
        own = np.frombuffer(matrix, np.int64).reshape(n, -1)
        out.append((np.frombuffer(ids, np.int64), np.pad(own, ((0, 0), (0, width - own.shape[1])))))
    return out


def _best(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first k entries of every row by score, then id."""
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, int)
    rank = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    return row[rank < k], ids[rank < k], scores[rank < k]


def search_blocks(queries: tuple[np.ndarray, np.ndarray], blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """(query row, id, score) of each query's k best among ``blocks``, without the query's own id."""
    own, q = queries
    high = np.stack([m.max(axis=0) for _, m in blocks])
    low = np.stack([m.min(axis=0) for _, m in blocks])
    reach = np.abs(q).max(initial=1).astype(float) * max(np.abs(high).max(), np.abs(low).max(), 1) * q.shape[1]
    kind = np.float64 if reach < 2**53 else np.int64  # floats are exact and faster below 2^53
    q = q.astype(kind)
    bounds = np.maximum(q, 0) @ high.T.astype(kind) + np.minimum(q, 0) @ low.T.astype(kind)
    order = np.argsort(-bounds, axis=1, kind="stable")
    row, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
    kth = np.full(len(q), np.iinfo(np.int64).min)
    for step in range(len(blocks)):
        block = order[:, step]
        open_ = bounds[np.arange(len(q)), block] >= kth
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            chosen = np.flatnonzero(open_ & (block == b))
            there, matrix = blocks[b]
            found = (q[chosen] @ matrix.T.astype(kind)).astype(np.int64)
            found[there[None, :] == own[chosen][:, None]] = np.iinfo(np.int64).min
            floor = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] > k else np.full(len(chosen), np.iinfo(np.int64).min)
            r, c = np.nonzero((found >= np.maximum(floor, kth[chosen])[:, None]) & (found > np.iinfo(np.int64).min))
            row, ids, scores = np.append(row, chosen[r]), np.append(ids, there[c]), np.append(scores, found[r, c])
        row, ids, scores = _best(row, ids, scores, k)
        full = np.flatnonzero(np.bincount(row, minlength=len(q)) == k)
        last = np.searchsorted(row, full, "right") - 1
        kth[full] = scores[last]
    return row, ids, scores


def _search(k: int) -> callable:
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            width = max(len(m) // (8 * n) for part in (vectors, queries) for n, m in zip(part["n"], part["matrix"]))
            blocks = _unpack(vectors, width)
            for own, q in _unpack(queries, width):
                row, ids, scores = search_blocks((own, q), blocks, k)
                for name, values in (("query_id", own[row]), ("vec_id", ids), ("score", scores)):
                    out[name].append(values)
        return pd.DataFrame({c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in out.items()})

    return run


def quantise(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with whole components floor(SCALE * x), of the vectors that are finite throughout."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best ``vectors`` for each of ``queries`` (vec_id, vector)."""
    schema = "n int, ids binary, matrix binary"
    pack = lambda df, name: materialize(df.repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInArrow(_pack, schema).withColumn("block", F.monotonically_increasing_id()), name)
    blocks, asked = pack(vectors, "vector-blocks"), pack(queries, "query-blocks")
    parts = lambda df, size: max(1, -(-df.count() // size))
    n_blocks, n_queries = parts(blocks, BLOCKS), parts(asked, QUERIES)
    spread = lambda df, own, n_own, other, n_other: df.withColumn(own, F.pmod(F.xxhash64("block"), F.lit(n_own))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))
    left = spread(blocks, "part", n_blocks, "turn", n_queries)
    right = spread(asked, "turn", n_queries, "part", n_blocks)
    found = left.groupBy("part", "turn").cogroup(right.groupBy("part", "turn")).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors, vectors.filter("vec_id % 20 = 0"))
