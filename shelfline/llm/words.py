"""Words of whole texts as arrays: hashes, places and sentence ends, computed a block at a time.

A word is a maximal run of letters, digits and combining marks (or of the characters of another
table). Texts are read in blocks of about a quarter million characters, cut at white space, so memory stays
bounded however long one text is.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BLOCK = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = re.compile(r"[ \n\r\t]+")


class Words(NamedTuple):
    """All words of some texts in order: 64-bit hashes, character offsets in their text, whether a
    sentence ends behind the word, and the number of words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    closes: np.ndarray
    counts: np.ndarray


@functools.cache
def word_characters() -> np.ndarray:
    """True at the code points that belong to words."""
    return np.array([chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(0x110000)])


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2^64 and of its inverse."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    up, down = np.full(size, FACTOR), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Rows, offsets and pieces of the texts, about BLOCK characters at a time; long texts are cut behind white space."""
    rows, offsets, pieces, size = [], [], [], 0
    for row, text in enumerate(texts):
        at, end = 0, len(text or "")
        while at < end:
            gap = _SPACE.search(text, at + BLOCK) if end - at > BLOCK else None
            cut = gap.end() if gap else end
            if size + cut - at > BLOCK and pieces:
                yield rows, offsets, pieces
                rows, offsets, pieces, size = [], [], [], 0
            rows.append(row)
            offsets.append(at)
            pieces.append(text[at:cut])
            size += cut - at + 1
            at = cut
    if pieces:
        yield rows, offsets, pieces


def code_points(pieces: list[str]) -> np.ndarray:
    """The pieces' code points with a zero between two pieces."""
    return np.frombuffer("\0".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)


def read_words(texts: Sequence[str | None], characters: np.ndarray | None = None, lower: bool = True) -> Words:
    """The words of ``texts``; null reads as empty. ``lower`` folds case (else only A-Z)."""
    characters = word_characters() if characters is None else characters
    counts = np.zeros(len(texts), np.int64)
    found: list[tuple[np.ndarray, ...]] = []
    for rows, offsets, pieces in blocks(texts):
        if lower:  # a few capitals fold to two characters; those pieces keep their length by folding singly
            low = [p.lower() for p in pieces]
            pieces = [a if len(a) == len(p) else "".join(c if len(c.lower()) != 1 else c.lower() for c in p) for a, p in zip(low, pieces)]
        code = code_points(pieces)
        code = np.where((code >= 65) & (code <= 90), code + np.uint32(32), code)
        inside = characters[code]
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        start = edge[::2]
        if not len(start):
            continue
        up, down = _powers(1 << (len(code) - 1).bit_length())
        values = (code + np.uint64(1)) * up[: len(code)]
        values[~inside] = 0
        hashes = mix(np.add.reduceat(values, start) * down[start])
        space = (code == 32) | ((code >= 9) & (code <= 13)) | (code == 0)
        stop = (code == 10) | (((code == 46) | (code == 33) | (code == 63)) & np.append(space[1:], True)) | (code == 0x3002)
        closes = np.logical_or.reduceat(stop, start)
        begin = np.cumsum([0, *(len(p) + 1 for p in pieces)])[:-1]
        piece = np.searchsorted(begin, start, "right") - 1
        counts += np.bincount(np.asarray(rows)[piece], minlength=len(texts))
        found.append((hashes, start - begin[piece] + np.asarray(offsets)[piece], closes))
    if not found:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool), counts)
    return Words(*(np.concatenate(x) for x in zip(*found)), counts)


def hash_runs(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, each from its first word to the one before ``end``."""
    up, down = _powers(1 << len(hashes).bit_length())
    total = np.append(np.uint64(0), np.add.accumulate(hashes * up[: len(hashes)]))
    return mix((total[end] - total[first]) * down[first] + (end - first).astype(np.uint64))


def read_shingles(texts: Sequence[str | None], size: int = 5, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in order, and their number per text.

    A text of fewer words has one shingle of all its words, or none if ``whole_short`` is false."""
    words = read_words(texts)
    ends = np.cumsum(words.counts)
    n = len(words.hashes)
    row = np.repeat(np.arange(len(texts)), words.counts)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    total, place = np.zeros(n, np.uint64), np.arange(n)
    for k in range(size):
        inside = place + k < ends[row]
        total = total * FACTOR + np.where(inside, padded[k : n + k], np.uint64(0))
    first = place == (ends - words.counts)[row]
    keep = (place + size <= ends[row]) | (whole_short & first)
    return mix(total[keep]), np.bincount(row[keep], minlength=len(texts))
