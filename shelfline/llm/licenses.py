"""License statements in whole texts: fixed phrases and templates with optional and replaceable parts.

Template markup: ``[...]`` may be absent, ``{n}`` stands for up to n words of any kind, and all other
words are mandatory and must match exactly. Each template is compiled into a token automaton, which runs
from every place where its first word stands.

Defined results: null texts are empty and hold no words. Phrases count at every place, also where they
repeat. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.words import read_words
from shelfline.tables import read_table

#: Phrases whose every place counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Whole texts of short licenses. Names, numbers of clauses and words in quotation marks may differ.
MIT_TEXT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files {2} to deal in the software without restriction including without limitation the rights to use copy
modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software
is furnished to do so subject to the following conditions the above copyright notice and this permission notice
[including the next paragraph] shall be included in all copies or substantial portions of the software the software is
provided {2} without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and {2} in no event shall the authors or copyright holders be liable for
any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
connection with the software or the use or other dealings in the software"""
BSD_CONDITIONS = """redistribution and use in source and binary forms with or without modification are permitted provided
that the following conditions are met {1} redistributions of source code must retain the above copyright notice this list
of conditions and the following disclaimer {1} redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution """
BSD_NAMES = """{1} neither the name of {12} nor the names of [its] contributors may be used to endorse or promote products
derived from this software without specific prior written permission """
BSD_DISCLAIMER = """this software is provided by {14} and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be
liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any
theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out
of the use of this software even if advised of the possibility of such damage"""

#: Label and template of common license statements, and of whole licenses.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license [version] 2 0"),
    ("mit", "released under [the terms of] the mit license"),
    ("mit", "licensed under [the terms of] the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {6} and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-notice", "licensed under [the terms of] the gnu general public license [as published by the free software foundation] [either] version {1}"),
    ("gpl-notice", "redistribute it and or modify it under the terms of the gnu [lesser] general public license"),
    ("cc-by-nc", "licensed under [a] cc by nc [{2}]"),
    ("cc-by-notice", "licensed under [a] creative commons attribution [{4}] license"),
    ("copyright-notice", "copyright [c] {12} all rights reserved"),
    ("mit-text", MIT_TEXT),
    ("bsd-2-clause-text", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause-text", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
]

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def word_table() -> np.ndarray:
    """Digits, letters a-z and everything beyond ASCII."""
    table = np.ones(0x110000, bool)
    table[:128] = [chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" for c in range(128)]
    return table


def hash_phrase(phrase: str, table: np.ndarray) -> list[int]:
    return [int(h) for h in read_words([phrase], table, lower=False).hashes]


class Template:
    """A token automaton: ``moves[state]`` maps a word to the next state, ``skips[state]`` are states
    reached without a word, ``wild`` states also take any word and lead to the next one."""

    def __init__(self, markup: str, table: np.ndarray):
        self.moves: list[dict[int, int]] = [{}]
        self.skips: list[list[int]] = [[]]
        self.wild: set[int] = set()
        opened = []
        for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", markup):
            if token == "[":
                opened.append(len(self.moves) - 1)
            elif token == "]":
                self.skips[opened.pop()].append(len(self.moves) - 1)
            elif token[0] == "{":
                first = len(self.moves) - 1
                for _ in range(int(token[1:-1])):
                    self.wild.add(self._grow())
                for state in range(first, len(self.moves) - 1):
                    self.skips[state].append(len(self.moves) - 1)
            else:
                for word in hash_phrase(token, table):
                    state = self._grow()
                    self.moves[state][word] = state + 1
        self.first = next(iter(self.moves[0]))

    def _grow(self) -> int:
        self.moves.append({})
        self.skips.append([])
        return len(self.moves) - 2

    def accepts(self, words: np.ndarray) -> bool:
        """Whether the template matches from the first of ``words`` on."""
        last = len(self.moves) - 1

        def close(states: set[int]) -> set[int]:
            todo = list(states)
            while todo:
                new = [s for s in self.skips[todo.pop()] if s not in states]
                states.update(new)
                todo += new
            return states

        now = close({0})
        for word in map(int, words):
            if last in now:
                return True
            now = close({t for s in now for t in (self.moves[s].get(word), s + 1 if s in self.wild else None) if t is not None})
            if not now:
                return False
        return last in now


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = word_table()
    phrases = [(np.array(hash_phrase(p, table), np.uint64), label) for p, label in PHRASES.items()]
    templates = [(Template(markup, table), label) for label, markup in TEMPLATES]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for whole in batches:
        for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
            words = read_words(batch.column("text").to_pylist(), table, lower=False)
            ends = np.cumsum(words.counts)
            n = len(ends)
            n_base, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[set[str]] = [set() for _ in range(n)]
            for phrase, label in phrases:
                at = np.flatnonzero(words.hashes == phrase[0])
                row = np.searchsorted(ends, at, "right")
                fits = at + len(phrase) <= ends[row]
                at, row = at[fits], row[fits]
                same = np.all([words.hashes[at + k] == w for k, w in enumerate(phrase)], axis=0) if len(at) else np.zeros(0, bool)
                at, row = at[same], row[same]
                place = at - (ends - words.counts)[row]
                np.add.at(n_base, row, 1)
                np.minimum.at(first, row, place)
                np.maximum.at(last, row, place)
                for r in np.unique(row):
                    base[r].add(label)
            places = {word: np.flatnonzero(words.hashes == np.uint64(word)) for word in {t.first for t, _ in templates}}
            for template, label in templates:
                at = places[template.first]
                for a, r in zip(at, np.searchsorted(ends, at, "right")):
                    if label not in more[r] and template.accepts(words.hashes[a : ends[r]]):
                        more[r].add(label)
            columns = [
                batch.column("doc_id"),
                pa.array(words.counts),
                pa.array(n_base),
                pa.array(first, mask=n_base == 0),
                pa.array(last, mask=n_base == 0),
                pa.array([",".join(sorted(b)) for b in base]),
                pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)]),
                pa.array([1.0 if m else 0.5 if b else 0.0 for b, m in zip(base, more)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its words, phrase places and labels; ``score`` is 1 where a template is
    accepted, 0.5 where only phrases stand, else 0."""
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
