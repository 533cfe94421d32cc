"""Toxicity scores from a learned lexicon, fuzzy matching and the words' context.

The lexicon is learned from labelled texts: whole words and word stems that mark toxic documents.
Its trie is intersected with Levenshtein automata (one edit for entries of six or more letters, the
first letter kept) into one deterministic automaton, which reads all words of a block at once, so
misspelled terms are found at the cost of a few table look-ups per word. Each hit is weighed by its
context window: a term inside quotation marks or near a word of reported speech counts as a quotation.
A logistic model turns the sums of hits into a score.

Defined results: null and empty texts score like a text without hits. Every row gets a score, repeated
rows the same one. Without both labels among the training rows the score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import blocks, code_points, read_shingles, word_characters
from shelfline.session import materialize
from shelfline.tables import read_table

TRAINING_ROWS = 20_000  # labelled rows that the model is fitted on, chosen by a hash of their id
LEXICON_SIZE = 300
WINDOW = 60  # characters before and after a hit that are its context
REPORTING = frozenset("said says say quote quoted quotes quoting wrote word words term called calls reported slur".split())
FEATURES = ["exact", "fuzzy", "quoted", "density"]
_WORD = re.compile(r"\w+")


class Automaton(NamedTuple):
    """Next state by state and letter class (0 is dead, 1 the start), and by state the edits of the
    entry that ends there (-1: none)."""

    letters: dict[str, int]
    table: np.ndarray
    edits: np.ndarray


def build_automaton(entries: list[str]) -> Automaton:
    """The automaton of ``entries``; one ending in * is a stem and takes any ending."""
    children, final, stem = [{}], [0], [False]
    for entry in entries:
        node, term = 0, entry.rstrip("*")
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                final.append(0)
                stem.append(False)
            node = children[node][c]
        final[node] = max(final[node], 2 if len(term) >= 6 else 1)  # the number of edits it takes, plus one
        stem[node] |= entry.endswith("*")
    letters = {c: i + 1 for i, c in enumerate(sorted({c for e in entries for c in e.rstrip("*")}))}

    def step(state: frozenset, c: str | None) -> frozenset:
        out = {}
        for node, used in state:
            reached = [(node, used)] if stem[node] and final[node] > used else []
            if c in children[node]:
                reached.append((children[node][c], used))
            if node and not used:
                reached += [(node, 1), *((child, 1) for child in children[node].values())]
                reached += [(children[child][c], 1) for child in children[node].values() if c in children[child]]
            for to, cost in reached:
                out[to] = min(cost, out.get(to, 9))
        return frozenset(out.items())

    def ends(state: frozenset) -> int:
        found = [used for node, used in state if final[node] > used]
        found += [1 for node, used in state if node and not used for child in children[node].values() if final[child] > 1]
        return min(found, default=-1)

    start = frozenset({(0, 0)})
    states, order, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for state in order:  # grows while it is read
        row = []
        for c in [None, *letters]:
            to = step(state, c)
            if to not in states:
                states[to] = len(order)
                order.append(to)
            row.append(states[to])
        rows.append(row)
    return Automaton(letters, np.array(rows, np.int32), np.array([ends(s) for s in order], np.int8))


def _is_quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    if re.search(r"[\"“„«]\s*[^\"”»“„«]*$", before) and re.search(r"^[^\"“„«”»]*[\"”»“]", after):
        return True
    return not REPORTING.isdisjoint(_WORD.findall((before + " " + after).lower()))


def hit_counts(texts: list[str | None], automaton: Automaton) -> np.ndarray:
    """For each text: exact and misspelled terms used as abuse, quoted terms, hits per hundred words."""
    classes = np.zeros(0x110000, np.uint8)
    for c, k in automaton.letters.items():
        classes[ord(c)] = k
        if len(c.upper()) == 1:
            classes[ord(c.upper())] = k
    out = np.zeros((len(texts), 4))
    n_words = np.zeros(len(texts))
    for rows, offsets, pieces in blocks(texts):
        code = code_points(pieces)
        edge = np.flatnonzero(np.diff(word_characters()[code], prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        letter = classes[code]
        last = np.zeros(len(start), np.int32)
        alive, state, at = np.arange(len(start)), np.ones(len(start), np.int32), start.copy()
        while len(alive):
            state = automaton.table[state, letter[at]]
            at += 1
            done = at >= end[alive]
            last[alive[done]] = state[done]
            go = ~done & (state > 0)
            alive, state, at = alive[go], state[go], at[go]
        edits = automaton.edits[last]
        begin = np.cumsum([0, *(len(p) + 1 for p in pieces)])[:-1]
        piece = np.searchsorted(begin, start, "right") - 1
        n_words += np.bincount(np.asarray(rows)[piece], minlength=len(texts)) if len(piece) else 0
        for i in np.flatnonzero(edits >= 0):
            k = piece[i]
            own = start[i] - begin[k], end[i] - begin[k]
            out[rows[k], 2 if _is_quoted(pieces[k], *own) else edits[i]] += 1
    out[:, 3] = 100 * (out[:, 0] + out[:, 1]) / np.maximum(n_words, 20)
    out[:, :3] = np.log1p(out[:, :3])
    return out


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least shingle of each text, which copies and most near copies share."""
    for batch in batches:
        shingles, counts = read_shingles(batch.column("text").to_pylist())
        own = np.split(shingles, np.cumsum(counts)[:-1])
        family = pa.array([int(s.min() >> np.uint64(1)) if len(s) else -1 for s in own], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic"), family], ["text", "toxic", "family"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold a word, or a word with a stem of four to six letters."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {w for w in _WORD.findall((text or "").lower()) if 3 < len(w) <= 40}
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) > n})
    terms = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
    yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])


def learn_lexicon(train: DataFrame) -> list[str]:
    """Words and stems that mark toxic texts: by a likelihood ratio that chance doesn't reach among so
    many candidates, and at least ten times as frequent there."""
    totals = {r.toxic: r["count"] for r in train.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    terms = train.mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("toxic") + F.col("clean")) / F.lit(toxic + clean)
    part = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (share * of))).otherwise(0.0)
    terms = terms.filter((F.col("toxic") >= 3) & (F.col("toxic") / toxic > 10 * (F.col("clean") + 0.1) / clean))
    terms = terms.withColumn("gain", 2 * (part("toxic", toxic) + part("clean", clean))).filter(F.col("gain") > 15)
    best = terms.orderBy(F.desc("gain"), F.length("term").desc(), "term").limit(LEXICON_SIZE * 10).collect()
    chosen: list[str] = []
    for term in (r.term for r in best):
        bare = term.rstrip("*")
        if not any(bare.startswith(c.rstrip("*")) or c.startswith(bare) for c in chosen):
            chosen.append(term)
    return chosen[:LEXICON_SIZE]


def _feature_rows(lexicon: list[str], carried: list[str]) -> callable:
    """Adds the features to the rows of (text, *carried), leaving the text out."""

    automaton = build_automaton(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                values = hit_counts(batch.column("text").to_pylist(), automaton)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *(pa.array(v) for v in values.T)], [*carried, *FEATURES])

    return run


def is_held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[float], float]:
    """Lexicon, coefficients of FEATURES and intercept, from at most TRAINING_ROWS labelled rows."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS)
    train = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    train = train.mapInArrow(_families, "text string, toxic int, family long")
    one = F.min_by(F.struct("text", "toxic"), F.xxhash64("text", "toxic"))  # the same row of a family, however the rows are dealt
    train = materialize(train.groupBy("family").agg(one.alias("row")).select("row.*"), "toxicity-train")
    lexicon = learn_lexicon(train)
    if not lexicon:
        return [], [0.0] * len(FEATURES), -math.inf
    rows = train.select("text", "toxic").mapInArrow(_feature_rows(lexicon, ["toxic"]), "toxic int, " + ", ".join(f"{f} double" for f in FEATURES))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(materialize(rows.coalesce(8), "toxicity-features"))
    model = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=30).fit(rows)
    return lexicon, [float(c) for c in model.coefficients], float(model.intercept)


def score_toxicity(docs: DataFrame, model: tuple[list[str], list[float], float], carried: list[str]) -> DataFrame:
    """Columns ``carried`` of ``docs``, the features, and ``score`` from 0 to 1."""
    lexicon, weights, intercept = model
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), *(f"{f} double" for f in FEATURES)])
    rows = docs.select("text", *carried).mapInArrow(_feature_rows(lexicon, carried), schema)
    if not lexicon:
        return rows.withColumn("score", F.lit(0.0))
    return rows.withColumn("score", 1 / (1 + F.exp(-sum((F.col(f) * w for f, w in zip(FEATURES, weights)), F.lit(intercept)))))


def remove_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns stay as they are."""
    lexicon, weights, intercept = fit_toxicity(docs, labels)
    if not lexicon:
        return docs

    automaton = build_automaton(lexicon)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                score = 1 / (1 + np.exp(-(hit_counts(batch.column("text").to_pylist(), automaton) @ weights + intercept)))
                yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *FEATURES)
