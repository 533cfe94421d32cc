"""Removal of repeated strings against a plain search of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import repeated_strings
from shelfline.llm.repeated_strings import remove_repeated_strings, repeated_windows


def _plain(texts, length):
    """(bytes left, removed runs) of each text, looking up every string of the texts."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((bytes(b for b, g in zip(d, gone) if not g), runs))
    return out


def _made_up_texts(rng):
    word = lambda: "".join(rng.choice("abcdeé漢 ") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = [None, "", "a" * 700, "ab" * 150, "short", passages[0], passages[0]]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(passages)
            start = rng.randrange(80)
            parts += [passage[start : start + rng.randrange(20, 300)], word() * rng.randrange(4)]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("most", [repeated_strings.MOST, 3])
def test_equals_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_strings, "MOST", most)  # 3: most anchors are looked up string by string
    texts = _made_up_texts(random.Random(1))
    # ids repeat and are null; the other columns are named like the operator's own
    rows = [(None if i % 9 == 0 else i // 2, t, "x", i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, start int, kept_bytes int").repartition(5)
    got = remove_repeated_strings(docs).select("start", "kept_bytes", "removed_runs", "piece").collect()
    assert {r.start: (bytes(r.kept_bytes), r.removed_runs) for r in got} == dict(enumerate(_plain(texts, 200)))
    assert len(got) == len(texts) and {r.piece for r in got} == {"x"}


def test_string_at_the_least_length(spark):
    shared = "".join(chr(97 + i * i % 26) + str(i) for i in range(90))[:200]
    docs = spark.createDataFrame([(1, "x" + shared + "1"), (2, "y" + shared + "2"), (3, shared[:199])], "doc_id long, text string")
    assert sorted((r.doc_id, bytes(r.kept_bytes)) for r in remove_repeated_strings(docs).collect()) == [(1, b"x1"), (2, b"y2"), (3, shared[:199].encode())]


def test_no_documents(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_misleading_hashes_are_noticed():
    """With base 1 a hash is the sum of the bytes, so it takes different strings for equal."""
    rng = random.Random(2)
    pieces = ["".join(rng.choice("ab") for _ in range(9)).encode() + b"ANCHOR" + "".join(rng.choice("ab") for _ in range(9)).encode() for _ in range(200)]
    group, reach = np.zeros(200, np.int64), np.full(200, 9)
    times = Counter(w for p in pieces for w in {p[i : i + 16] for i in range(9)})
    expected = [times[p[i : i + 16]] > 1 for p in pieces for i in range(9)]
    assert repeated_windows(pieces, group, reach, 16, base=1).tolist() == expected
    assert repeated_windows(pieces, group, reach, 16).tolist() == expected
