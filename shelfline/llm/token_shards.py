"""Token ids in training order: fixed-stride binary shards for sequential, resumable reads.

Texts are encoded, closed with an end mark and cut into sequences of fixed length, the last one padded
with end marks. A keyed Feistel permutation gives every sequence its own slot among 0..n-1: values that
fall beyond n walk on along their cycle. Slots are partitioned by range, and each shard holds a fixed
number of them, so slot s lies in shard s // SHARD at byte (s % SHARD) * stride.

The encoded sequences are written once and numbered by file and row, so a lost executor repeats its own
part and every slot stays the same.

Defined results: null and empty texts give a sequence of end marks only. Repeated rows keep their own
slots. Rows without doc_id are kept with a null id. An empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.tokenizer import END_OF_TEXT, load_encoding, share_vocabulary
from shelfline.llm.words import mix
from shelfline.session import materialize, new_work_dir, shuffle_files_released
from shelfline.tables import read_table

LENGTH = 512  # tokens of a sequence
SHARD = 8192  # sequences of a shard
ROW = 256  # sequences of an output row
PASSES = 4  # ranges of shards that are shuffled and written one after another
TOKEN = np.dtype("<u2")


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``index`` under a permutation of 0..n-1 that ``key`` selects."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    slots = index.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> np.uint64(half), slots[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        slots[todo] = (left << np.uint64(half)) | right
        todo = todo[slots[todo] >= n]
    return slots.astype(np.int64)


def encode_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """(doc_id, part, tokens): each text's sequences of ``length`` little-endian 16-bit ids."""
    ranks = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for whole in batches:
            for batch in (whole.slice(i, 200) for i in range(0, whole.num_rows, 200)):
                rows, parts, tokens = [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.array(encoding.encode_ordinary(text or ""), TOKEN)
                    n = len(ids) // length + 1
                    padded = np.full(n * length, END_OF_TEXT, TOKEN)
                    padded[: len(ids)] = ids
                    rows += [row] * n
                    parts += range(n)
                    tokens += [s.tobytes() for s in padded.reshape(n, length)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(parts, pa.int32()), pa.array(tokens, pa.binary())], ["doc_id", "part", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, part int, tokens binary")


def _pack(shard: int) -> callable:
    """Joins the sequences of up to ROW consecutive slots of a shard into one payload."""
    names = ["shard", "first_slot", "doc_ids", "parts", "payload"]
    size = min(ROW, shard)

    def row(slots: list[int], ids: list, parts: list[int], tokens: list[bytes]) -> pa.RecordBatch:
        values = [[slots[0] // shard], [slots[0]], [ids], [parts], [b"".join(tokens)]]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        for batch in batches:
            for values in zip(*(batch.column(c).to_pylist() for c in ("slot", "doc_id", "part", "tokens"))):
                if held[0] and values[0] % shard % size == 0:
                    yield row(*held)
                    held = ([], [], [], [])
                for column, value in zip(held, values):
                    column.append(value)
        if held[0]:
            yield row(*held)

    return run


def _place_sequences(docs: DataFrame, key: int, vocabulary: str | None, length: int) -> tuple[DataFrame, int]:
    """The encoded sequences with their slots, and how many there are."""
    encoded = materialize(encode_sequences(docs, vocabulary, length), "sequences", compression="zstd")
    placed = encoded.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = placed.groupBy("file").count()
    before = F.sum("count").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = materialize(files.select("file", "count", F.coalesce(before, F.lit(0)).alias("before")), "sequence-files")
    n = files.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), n, key))

    slot = slot.asNondeterministic()  # else a filter on the slot computes it again, in a second Python process of the task
    return placed.join(files.select("file", "before"), "file").select("doc_id", "part", "tokens", slot(F.col("before") + F.col("row")).alias("slot")), n


def _deal_shards(placed: DataFrame, shard: int, first: int, end: int) -> DataFrame:
    """``placed``, which holds the slots of the shards from ``first`` up to ``end``, in order with one shard to a task."""
    return placed.repartitionById(end - first, (F.floor(F.col("slot") / shard) - first).cast("int")).sortWithinPartitions("slot")


def order_for_training(docs: DataFrame, key: int = 2024, vocabulary: str | None = None, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """Rows of ROW consecutive slots, in order within each shard: shard, first_slot, the doc_ids and parts
    of the sequences, and their ids as ``payload`` with a stride of 2 * ``length`` bytes."""
    placed, n = _place_sequences(docs, key, vocabulary, length)
    rows = _deal_shards(placed, shard, 0, max(1, -(-n // shard)))
    return rows.mapInArrow(_pack(shard), "shard long, first_slot long, doc_ids array<long>, parts array<int>, payload binary")


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _write_rows(rows: DataFrame, folder: str, pack: callable = iter) -> DataFrame:
    """Writes the payloads to one file per shard; returns the other columns with each payload's file and range.

    ``pack`` makes the rows of order_for_training from ``rows`` in the Python process that writes them: with one
    after another, a task would hold two processes, and executors keep them for later jobs."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(folder)
        store.create_dir(base)
        shard, out, size, path = None, None, 0, None

        def close() -> None:
            if out is not None:
                out.close()
                store.move(f"{path}.part-{attempt}", path)

        attempt = np.random.default_rng().integers(1 << 62)
        for batch in pack(batches):
            paths, offsets, sizes = [], [], []
            for number, payload in zip(batch.column("shard").to_pylist(), batch.column("payload").to_pylist()):
                if number != shard:
                    close()
                    shard, size = number, 0
                    path = f"{base}/shard-{shard:08d}.bin"
                    out = store.open_output_stream(f"{path}.part-{attempt}")
                out.write(payload)
                paths.append(path)
                offsets.append(size)
                sizes.append(len(payload))
                size += len(payload)
            kept = [batch.column(c) for c in ("shard", "first_slot", "doc_ids", "parts")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(paths, pa.string()), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())], ["shard", "first_slot", "doc_ids", "parts", "path", "offset", "n_bytes"])
        close()

    return materialize(rows.mapInArrow(write, "shard long, first_slot long, doc_ids array<long>, parts array<int>, path string, offset long, n_bytes long"), "shard-rows")


def write_shard_files(rows: DataFrame, folder: str) -> DataFrame:
    """Writes ``rows`` of order_for_training as one binary file per shard under ``folder``, a new folder
    that all executors reach, and returns (shard, path, n_bytes). A repeated task replaces its own file."""
    ordered = rows.repartition("shard").sortWithinPartitions("shard", "first_slot")
    return _write_rows(ordered, folder).groupBy("shard", "path").agg(F.sum("n_bytes").alias("n_bytes"))


def write_for_training(docs: DataFrame, folder: str, key: int = 2024, vocabulary: str | None = None, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """Writes the shard files of ``docs`` under ``folder``, a new folder that all executors reach, and returns
    the rows of order_for_training with the ``path`` of their shard. Payloads are read back from the files.

    A task holds one shard in order, so the rows aren't shuffled again. The shards are written in PASSES ranges;
    each range's shuffle files are deleted before the next range is shuffled, so the disk never holds them all."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_store(folder)
        for whole in batches:
            for batch in (whole.slice(i, 32) for i in range(0, whole.num_rows, 32)):
                payloads = []
                for path, offset, size in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "n_bytes"))):
                    with store.open_input_file(path) as f:
                        f.seek(offset)
                        payloads.append(f.read(size))
                columns = [batch.column(c) for c in ("shard", "first_slot", "doc_ids", "parts")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.binary()), batch.column("path")], ["shard", "first_slot", "doc_ids", "parts", "payload", "path"])

    written = []
    with shuffle_files_released(docs.sparkSession):
        placed, n = _place_sequences(docs, key, vocabulary, length)
        shards = max(1, -(-n // shard))
        step = -(-shards // PASSES)
        for first in range(0, shards, step):
            end = min(first + step, shards)
            rows = placed.where(F.col("slot").between(first * shard, end * shard - 1))
            written.append(_write_rows(_deal_shards(rows, shard, first, end), folder, _pack(shard)))
    return functools.reduce(DataFrame.unionAll, written).mapInArrow(read, "shard long, first_slot long, doc_ids array<long>, parts array<int>, payload binary, path string")


def read_slots(folder: str, first: int, count: int, length: int = LENGTH, shard: int = SHARD) -> np.ndarray:
    """The token ids of ``count`` slots from ``first`` on, read by position from the shard files."""
    store, base = _open_store(folder)
    stride, parts = length * TOKEN.itemsize, []
    while count > 0:
        take = min(count, shard - first % shard)
        with store.open_input_file(f"{base}/shard-{first // shard:08d}.bin") as f:
            f.seek(first % shard * stride)
            parts.append(np.frombuffer(f.read(take * stride), TOKEN).reshape(-1, length))
        first, count = first + take, count - take
    return np.concatenate(parts) if parts else np.zeros((0, length), TOKEN)


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, written as shard files."""
    return write_for_training(read_table(spark, data_dir, "documents"), new_work_dir(spark, "shards"))
