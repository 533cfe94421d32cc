"""Removal of passages that repeat across documents.

Two kinds of runs of words are hashed (words only, so case and punctuation don't matter) and looked up
in the whole corpus. The first occurrence, by doc_id and place, stays; later ones are cut out.

* Every run of two consecutive sentences, or of as many more as it takes to hold MIN_WORDS words, so lists
  and verse are covered too. Sentences longer than 24 words count as several.
* Runs of RUN words that start anywhere, also inside a sentence. Of any RUN runs that start one word
  after another, the one with the least hash is taken, so copies of a passage give the same runs
  wherever their sentences begin and end. Every repeated passage of 2 * RUN - 1 words holds such a run,
  and at most RUN - 1 words at each of its ends are left.

Only hashes are compared across documents; a document's own places are found again when it is cut.

Defined results: null and empty texts stay as they are, as do rows without a doc_id. Rows with one
doc_id are one document and not compared with each other. A run of fewer than MIN_WORDS words never
counts as repeated. Where repeated runs join to a passage of fewer words than asked for, it stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.membership import split_by_membership
from shelfline.llm.words import FACTOR, Words, hash_runs, mix, read_words
from shelfline.session import materialize
from shelfline.tables import read_table

LONGEST = 24  # words of a sentence
MIN_WORDS = 8  # words of a run of sentences
RUN = 12  # words of a run that starts anywhere
PASSAGE = 25  # words from which on documents are cut; shorter repeats are phrases, names and headings
ROWS = 1000  # texts read at a time


class Runs(NamedTuple):
    """Runs of words by their first word: row of the text, hash, numbers of the first word and of the one behind
    the run, character range, and how many words behind an equal run of the same text one must start to repeat it."""

    row: np.ndarray
    span: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    apart: np.ndarray


def _sentence_runs(words: Words, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and least distance of every run of two sentences, or more if those are short."""
    place = np.arange(len(row))
    opens = np.append(True, words.closes[:-1] | (row[1:] != row[:-1]))
    within = place - np.maximum.accumulate(np.where(opens, place, 0))
    first = np.flatnonzero(within % LONGEST == 0)
    end = np.append(first[1:], len(row))
    second = np.arange(1, len(first) + 1)
    last = np.maximum(second, np.searchsorted(end, first + MIN_WORDS))
    whole = np.flatnonzero(last < len(end))
    whole = whole[row[first[last[whole]]] == row[first[whole]]]
    first, end = first[whole], end[last[whole]]
    return first, end, np.where(last[whole] == second[whole], 1, end - first)


def _word_runs(words: Words, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and least distance of the runs of RUN words that have the least hash among their neighbours."""
    last = np.cumsum(words.counts)[row]
    first = np.flatnonzero(np.arange(len(row)) + RUN <= last)
    # the ends of texts hold the greatest value, so no window sees runs of two texts
    none = np.full(RUN - 1, np.iinfo(np.uint64).max)
    value = np.full(len(row), none[0])
    value[first] = hash_runs(words.hashes, first, first + RUN)
    least = sliding_window_view(np.concatenate([none, value, none]), RUN).min(axis=1)
    first = first[(value == sliding_window_view(least, RUN).max(axis=1))[first]]
    return first, first + RUN, np.full(len(first), RUN)


def find_runs(texts: Sequence[str | None]) -> Runs:
    """All runs of the texts that are compared."""
    words = read_words(texts)
    row = np.repeat(np.arange(len(texts)), words.counts)
    if not len(row):
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.uint64, *[np.int64] * 5)))
    first, end, apart = (np.concatenate(x) for x in zip(_sentence_runs(words, row), _word_runs(words, row)))
    order = np.argsort(first, kind="stable")
    first, end, apart = first[order], end[order], apart[order]
    of = row[first]
    length = np.array([len(t or "") for t in texts])[of]
    stop = np.where(end < np.cumsum(words.counts)[of], np.append(words.starts, 0)[end], length)
    return Runs(of, hash_runs(words.hashes, first, end), first, end, words.starts[first], stop, apart)


def _in_text(row: np.ndarray, span: np.ndarray) -> np.ndarray:
    """One value for a run and the text that it stands in."""
    return mix(row.astype(np.uint64) * FACTOR + span)


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each document's runs."""
    for whole in batches:
        for batch in (whole.slice(i, ROWS) for i in range(0, whole.num_rows, ROWS)):
            runs = find_runs(batch.column("text").to_pylist())
            _, one = np.unique(_in_text(runs.row, runs.span), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.span[one].view(np.int64)), batch.column("doc_id").take(pa.array(runs.row[one]))], ["span", "doc_id"])


def find_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the hashes of a document's runs that a document of lower id holds too."""
    rows = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    spans = materialize(rows.mapInArrow(_span_rows, "span long, doc_id long"), "spans")
    repeated = spans.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first != last").select("span", "first")
    return spans.join(repeated, "span").filter("doc_id != first").groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def _cut(least_words: int) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """The texts without the runs listed for them and without those that repeat within a text, where
    such runs join to passages of ``least_words`` words."""

    def run(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), ROWS):
            own = texts.iloc[at : at + ROWS].tolist()
            listed = [np.asarray(s if s is not None else [], np.int64) for s in spans.iloc[at : at + ROWS]]
            runs = find_runs(own)
            keys = _in_text(runs.row, runs.span)
            known = _in_text(np.repeat(np.arange(len(own)), [len(s) for s in listed]), np.concatenate(listed).view(np.uint64))
            _, first, which = np.unique(keys, return_index=True, return_inverse=True)
            gone = np.flatnonzero((runs.first - runs.first[first[which]] >= runs.apart) | np.isin(keys, known))
            passages: list[list[int]] = []
            for row, *run in zip(*(x[gone].tolist() for x in (runs.row, runs.start, runs.end, runs.first, runs.last))):
                if passages and passages[-1][0] == row and run[0] <= passages[-1][2]:
                    passages[-1][2], passages[-1][4] = max(passages[-1][2], run[1]), max(passages[-1][4], run[3])
                else:
                    passages.append([row, *run])
            kept: dict[int, list[str]] = {}
            upto: dict[int, int] = {}
            for row, start, end, word, last in passages:
                if last - word >= least_words:
                    kept.setdefault(row, []).append(own[row][upto.get(row, 0) : start])
                    upto[row] = end
            for row, end in upto.items():
                own[row] = "".join([*kept[row], own[row][end:]])
            out += own
        return pd.Series(out, dtype=object)

    return run


def remove_repeated_spans(docs: DataFrame, least_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated passages of at least ``least_words`` words cut from ``text``, and ``cut_chars``, how
    much that was (it replaces a column of that name)."""
    found = materialize(find_repeated_spans(docs), "repeated").withColumnRenamed("doc_id", "found_id")
    docs = docs.drop("cut_chars")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    possible, others = split_by_membership(rows, "doc_id", found)
    both = possible.join(found, possible["doc_id"] == found["found_id"], "left").drop("found_id")
    both = both.union(others.withColumn("spans", F.lit(None).cast("array<long>")))
    cut = F.pandas_udf(_cut(least_words), "string")("text", "spans")
    both = both.select("row", "text", F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(cut).alias("kept"))
    columns = [F.col("kept").alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return both.select(*columns, F.coalesce(F.length("text") - F.length("kept"), F.lit(0)).alias("cut_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's remaining text and how many characters were cut."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"), PASSAGE)
