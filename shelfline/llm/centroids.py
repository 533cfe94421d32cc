"""Exact k-means over vectors of whole numbers, held as codes of distinct subvectors.

Vectors are packed and every pack is encoded once: its columns are cut into blocks, each with a dictionary
of its distinct subvectors and one code a vector. A block is halved until its dictionary is small against
the pack, so copied vectors share long subvectors and other vectors single components. In each round a
task computes the distances of the dictionary entries to the centroids, and a vector's distance is the sum
over its codes. New centroids come from counts of the codes in the same way. Only one sum per centroid
and component reaches the driver.

Defined results: vectors that are null, of another size, or hold null or non-finite components take no part.
Every row counts, also where ids repeat or are null. With fewer vectors than centroids, every vector is one.
Distances and their sums are 64-bit, so components beyond 2^27 after scaling are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import materialize
from shelfline.tables import read_table

SIZE = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
PACK = 1 << 14  # vectors encoded together
SHARE = 4  # vectors of a pack for each entry that a dictionary may have

PACKED = "ids array<long>, blocks array<struct<at int, width int, entries array<long>, codes array<int>>>"


def encode(vectors: np.ndarray) -> list[dict]:
    """Dictionary-encoded blocks of columns; together they hold ``vectors`` without loss."""
    blocks, open_ = [], [(0, vectors.shape[1])]
    while open_:
        at, width = open_.pop()
        entries, codes = np.unique(vectors[:, at : at + width], axis=0, return_inverse=True)
        if width > 1 and len(entries) * SHARE > len(vectors):
            open_ += [(at, width // 2), (at + width // 2, width - width // 2)]
        else:
            blocks.append({"at": at, "width": width, "entries": entries.ravel(), "codes": codes.ravel()})
    return blocks


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encodes PACK vectors at a time."""
    kind = pa.list_(pa.struct([("at", pa.int32()), ("width", pa.int32()), ("entries", pa.list_(pa.int64())), ("codes", pa.list_(pa.int32()))]))

    def pack(rows: pa.Table) -> pa.RecordBatch:
        matrix = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return pa.RecordBatch.from_arrays([pa.array([rows.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([encode(matrix)], kind)], ["ids", "blocks"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PACK:
            rows = pa.Table.from_batches(held)
            yield pack(rows.slice(0, PACK))
            held = rows.slice(PACK).to_batches()
    if sum(b.num_rows for b in held):
        yield pack(pa.Table.from_batches(held))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """Ids and (first column, entries, codes) of every pack."""
    for batch in batches:
        for ids, blocks in zip(batch.column("ids"), batch.column("blocks")):
            fields = [(b["at"].as_py(), b["width"].as_py(), b["entries"].values.to_numpy(), b["codes"].values.to_numpy()) for b in blocks]
            yield ids.values, [(at, entries.reshape(-1, width), codes) for at, width, entries, codes in fields]


def nearest(blocks: list[tuple[int, np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; the first of equally near ones."""
    total = np.zeros((len(blocks[0][2]), len(centroids)), np.int64)
    for at, entries, codes in blocks:
        difference = entries[:, None, :] - centroids[None, :, at : at + entries.shape[1]]
        total += (difference * difference).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray) -> Callable:
    """Per task and centroid: how many vectors are nearest to it, and their sums by component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        sums, sizes = np.zeros_like(centroids), np.zeros(k, np.int64)
        for _, blocks in _blocks(batches):
            cluster, _ = nearest(blocks, centroids)
            sizes += np.bincount(cluster, minlength=k)
            for at, entries, codes in blocks:
                times = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                sums[:, at : at + entries.shape[1]] += times @ entries
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(sizes), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    return run


def _assign(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _blocks(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def quantise(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with whole components floor(scale * x), of the vectors with ``size`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.filter(F.size("embedding") == size).filter(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def first_by_hash(vectors: DataFrame, count: int = CLUSTERS, seed: int = 3) -> np.ndarray:
    """The ``count`` vectors whose ids have the least SHA-256 with ``seed``."""
    key = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    return np.array([r.vector for r in vectors.orderBy(key, "vector").limit(count).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of ``vectors`` (vec_id, vector) after ``rounds`` rounds, and the final centroids.

    A round moves every centroid to the rounded-down mean of the vectors nearest to it, and leaves it where there are none."""
    packs = materialize(vectors.mapInArrow(_packs, PACKED), "vector-codes")
    for _ in range(rounds if len(centroids) else 0):
        sums = packs.mapInArrow(_sums(centroids), "cluster int, size long, sums array<long>")
        sums = sums.select("cluster", "size", F.posexplode("sums").alias("component", "total")).groupBy("cluster", "component")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "size")]
        moved = centroids.copy()
        for row in sums.agg(*exact).filter("size > 0").collect():
            moved[row.cluster, row.component] = int(row.total) // int(row.size)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    return packs.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the cluster's and the whole inertia and a digest of its centroid."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    found, centroids = cluster_vectors(vectors, first_by_hash(vectors))
    found = materialize(found, "vector-clusters")
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
    whole = found.agg(F.sum("distance").alias("inertia"))
    small = F.broadcast(per_cluster.join(whole))  # one row a centroid
    return found.join(small, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
