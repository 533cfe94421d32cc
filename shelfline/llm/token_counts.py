"""Token counts under a unigram model, computed once per shared prefix.

A text's pre-tokens are its white-space separated words, each with a leading word mark. The distinct
new ones of a batch are visited in sorted order, which is the depth-first order of their trie: the
forward scores of a prefix are kept on a stack and serve every pre-token that begins with it; the count
at a terminal is stored and looked up from then on.

The vocabulary file holds pieces in order of their frequency but no probabilities, so a piece's score is
its logarithm under Zipf's law, -log(rank + 1). Characters outside the vocabulary cost one token per byte.

Defined results: null, empty and blank texts have no tokens. Repeated rows count alike.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from shelfline.tables import read_table

MARK = "▁"
STORED = 500_000  # pre-tokens whose counts a task keeps; all are computed, however many there are
SCHEMA = "doc_id long, n_tokens long, n_words long"


def read_pieces(model: bytes) -> dict[str, float]:
    """Log scores of the model's pieces, without control and byte pieces."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(reader.get_piece_size()) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i))]
    return {reader.id_to_piece(i): -math.log(rank + 2) for rank, i in enumerate(plain)}


def count_tokens(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the best segmentation of every word (the fewest among equal ones)."""
    longest, unknown = max(map(len, pieces)), -math.log(len(pieces) + 2) - 1
    counts, previous = {}, ""
    best: list[tuple[float, int]] = [(0.0, 0)]  # by prefix length: score, minus the number of pieces
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, previous):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top = None
            for start in range(max(0, end - longest), end):
                score = pieces.get(word[start:end])
                if score is not None:
                    before = best[start]
                    reached = (before[0] + score, before[1] - 1)
                    if top is None or reached > top:
                        top = reached
            n = len(word[end - 1].encode("utf-8", "surrogatepass"))
            before = best[end - 1]
            if top is None or word[end - 1] not in pieces and (before[0] + n * unknown, before[1] - n) > top:
                top = (before[0] + n * unknown, before[1] - n)
            best.append(top)
        counts[word] = -best[-1][1]
        previous = word
    return counts


def count_document_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_words) for every row; the model file may be named by TOKENIZER_DIR."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = read_pieces(model.value), {}
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                words = [(text or "").split() for text in batch.column("text").to_pylist()]
                if len(known) > STORED:
                    known = {}
                new = set().union(*words) - known.keys()
                known |= {w[1:]: n for w, n in count_tokens((MARK + w for w in new), pieces).items()}
                totals = [sum(map(known.__getitem__, own)) for own in words]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(map(len, words), pa.int64())], ["doc_id", "n_tokens", "n_words"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document."""
    return count_document_tokens(read_table(spark, data_dir, "documents"))
