"""Byte-level BPE from a rank file; the file's bytes travel to the tasks in a broadcast."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256  # free in the rank file


def share_vocabulary(spark: SparkSession, path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Broadcast:
    """The vocabulary file at ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
