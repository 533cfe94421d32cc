"""Hands rows one by one to a writer that opens and closes once per partition; standard library only, so it
can be shipped to Python workers by value."""

from __future__ import annotations


def local_path(path: str) -> str:
    """A path the Python file API can open: plain paths and ``file:`` URIs of a folder that
    every executor mounts."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"the row writer needs a mounted folder, not {path!r}")
    return path


class PartitionFileWriter:
    """Writes the rows of one partition to a JSON-lines file. Every attempt has a file of its own; ``close`` tells
    its name, or None where the rows failed."""

    def __init__(self, out_dir: str):
        self.out_dir = local_path(out_dir).rstrip("/")
        self.handle = None
        self.name = None

    def open(self, epoch_id: int) -> None:
        import os
        import uuid

        os.makedirs(self.out_dir, exist_ok=True)
        self.name = f"batch-{epoch_id:06d}-{uuid.uuid4().hex}.jsonl"
        self.handle = open(f"{self.out_dir}/{self.name}", "w", encoding="utf-8")

    def process(self, row: dict) -> None:
        import json

        self.handle.write(json.dumps(row, default=str, allow_nan=True) + "\n")

    def close(self, error: Exception | None) -> str | None:
        self.handle.close()
        return None if error else self.name


def write_partition(writer, epoch_id: int):
    """A function for ``mapInArrow`` that hands a partition's rows to ``writer`` and returns the name it closed with."""

    def run(batches):
        import pyarrow

        error = None
        writer.open(epoch_id)
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    writer.process(row)
        except Exception as e:
            error = e
            raise
        finally:
            name = writer.close(error)
        yield pyarrow.RecordBatch.from_arrays([pyarrow.array([name], pyarrow.string())], ["file"])

    return run
