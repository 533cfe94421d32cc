"""Removal of every byte that lies in a long string which also starts anywhere else.

Texts are compared as UTF-8 bytes. Every string of ``length`` bytes has an anchor: the GRAM bytes inside
it with the least hash. Equal strings have equal anchors, so only texts that share an anchor are compared:

1. Anchors that occur once in all texts are sorted out. Strings next to each other with one anchor form a
   piece of text, so an anchor is looked up once, not once per string.
2. Pieces that are equal throughout (128-bit BLAKE2 digests) repeat throughout. Of each, one goes on.
3. The different pieces around an anchor are suffix-sorted: a mergesort whose comparisons find the common
   extension of two suffixes by binary search over prefix polynomial hashes. In that order equal strings
   are neighbours. The order and all matches are then checked byte by byte; if a hash misled, the work is
   repeated with another base.
4. Around an anchor with more than MOST different pieces, which one task should not sort, every string is
   looked up by its digest instead.

Defined results: a null text counts as empty. Texts shorter than ``length`` bytes have no such string. Every
row is a text of its own, also where ids or whole rows repeat or are null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.membership import split_by_membership
from shelfline.llm.words import FACTOR, mix
from shelfline.session import materialize
from shelfline.tables import read_table

LENGTH = 200
GRAM = 32
BLOCK = 1 << 19  # bytes searched for anchors at a time
PLACES = np.uint64((1 << 20) - 1)  # low bits of a hash that hold a place in a block
MOST = 1 << 14  # different pieces around one anchor that a task sorts
PIECES = 1 << 12  # pieces sorted together


class Hashes:
    """Compares strings of ``data`` by prefix polynomial hashes modulo 2^64 with an odd ``base``."""

    def __init__(self, data: np.ndarray, base: int):
        up = np.full(len(data) + 1, base, np.uint64)
        self.down = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
        up[0] = self.down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(self.down, out=self.down)
        self.total = np.append(np.uint64(0), np.add.accumulate((data.astype(np.uint64) + np.uint64(1)) * up[:-1]))
        self.data = np.append(data, np.uint8(0)).astype(np.int16)

    def of(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.total[at + size] - self.total[at]) * self.down[at]

    def compare(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
        """Negative where the suffix at ``a`` comes before the one at ``b``, 0 where they are equal."""
        limit = np.minimum(a_end - a, b_end - b)
        common = np.zeros(len(a), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(common + step <= limit)
            i, j = (a + common)[fits], (b + common)[fits]
            common[fits[self.of(i, step) == self.of(j, step)]] += step
        following = [np.where(x + common < end, self.data[x + common], -1) for x, end in ((a, a_end), (b, b_end))]
        return following[0] - following[1]


def sort_suffixes(hashes: Hashes, group: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The order of the suffixes data[at:end] within their groups, which stand in order."""
    n = len(group)
    slot = np.arange(n)
    opens = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:n])
    sizes = np.diff(np.append(opens, n))
    first, size = np.repeat(opens, sizes), np.repeat(sizes, sizes)
    order, width = slot.copy(), 1
    while width < sizes.max(initial=0):  # runs of ``width`` are sorted; each finds its places among its neighbour run
        run, within = np.divmod(slot - first, width)
        is_left = run % 2 == 0
        other = first + np.where(is_left, run + 1, run - 1) * width
        low, high = np.zeros(n, np.int64), np.clip(first + size - other, 0, width)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            x, y = order[open_], order[other[open_] + middle]
            sign = hashes.compare(at[y], end[y], at[x], end[x])
            before = np.where(is_left[open_], sign < 0, sign <= 0)
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        merged = order.copy()
        merged[first + run // 2 * 2 * width + within + low] = order
        order, width = merged, 2 * width
    return order


def repeated_windows(pieces: list[bytes], group: np.ndarray, reach: np.ndarray, length: int, base: int = int(FACTOR)) -> np.ndarray:
    """Which strings of ``length`` bytes, over all pieces in order, are in another piece of their group too.

    ``reach`` says how far behind the start of each piece its anchor begins; groups stand in order."""
    data = b"".join(pieces)
    end = np.cumsum([len(p) for p in pieces])
    start = end - [len(p) for p in pieces]
    at = start + reach
    hashes = Hashes(np.frombuffer(data, np.uint8), base)
    order = sort_suffixes(hashes, group, at, end)
    counts = (end - start - length + 1)[order]
    piece = np.repeat(order, counts)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + start[piece]
    ahead = at[piece] - place
    # the same group and bytes before the anchor, in order of the bytes behind it
    key = mix(hashes.of(place, ahead) + mix(ahead.astype(np.uint64) + np.uint64(length) * group[piece].astype(np.uint64)))
    by_key = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[by_key[:-1]] == key[by_key[1:]])
    one, two = by_key[same], by_key[same + 1]
    behind = length - ahead
    equal = (behind[one] == behind[two]) & (hashes.of(at[piece[one]], behind[one]) == hashes.of(at[piece[two]], behind[two]))
    one, two = one[equal], two[equal]
    if not _holds(data, order, group, at, end, place[one], place[two], length):
        return repeated_windows(pieces, group, reach, length, base * 6364136223846793005 % (1 << 64))
    found = np.zeros(len(data) + 1, bool)
    found[place[one]] = found[place[two]] = True
    window = np.concatenate([np.arange(s, e - length + 1) for s, e in zip(start, end)]) if pieces else np.zeros(0, np.int64)
    return found[window]


def _holds(data: bytes, order: np.ndarray, group: np.ndarray, at: np.ndarray, end: np.ndarray, one: np.ndarray, two: np.ndarray, length: int) -> bool:
    """Whether the suffixes really are in order and the strings at ``one`` and ``two`` really are equal."""
    if len(np.unique(order)) < len(order):  # contradictory comparisons
        return False
    same = np.flatnonzero(group[order[1:]] == group[order[:-1]])
    a, b = order[same], order[same + 1]
    if not all(data[i:j] <= data[k:l] for i, j, k, l in zip(at[a].tolist(), end[a].tolist(), at[b].tolist(), end[b].tolist())):
        return False
    by_place = np.argsort(one, kind="stable")
    one, two = one[by_place], two[by_place]
    opens = np.flatnonzero(np.append(True, (np.diff(one) != 1) | (np.diff(two) != 1))[: len(one)])
    size = np.diff(np.append(opens, len(one))) + length - 1
    return all(data[i : i + n] == data[j : j + n] for i, j, n in zip(one[opens].tolist(), two[opens].tolist(), size.tolist()))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def find_pieces(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, number of strings, anchor, hash of the anchor) of all pieces of the texts that end at ``ends``."""
    found = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)]
    borders = np.unique(np.concatenate([ends, ends - length + 1]))
    hashes = np.zeros(0, np.uint64)
    powers = Hashes(np.zeros(min(len(data), BLOCK + length), np.uint8), int(FACTOR))
    up = np.diff(powers.total)  # a zero byte counts as 1
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin : begin + BLOCK + length - 1].astype(np.uint64) + np.uint64(1)
        total = np.append(np.uint64(0), np.add.accumulate(part * up[: len(part)]))
        hashes = mix((total[GRAM:] - total[:-GRAM]) * powers.down[: len(total) - GRAM])
        least = _least((hashes & ~PLACES) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1)
        anchor = (least & PLACES).astype(np.int64)
        inside = borders[(borders > begin) & (borders < begin + len(anchor))] - begin
        start = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, inside]))
        count = np.diff(np.append(start, len(anchor)))
        text = np.searchsorted(ends, start + begin, "right")
        whole = start + begin + count - 1 + length <= ends[text]
        start, count, text = start[whole], count[whole], text[whole]
        found.append((text, start + begin, count, anchor[start] + begin, hashes[anchor[start]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins and ends."""
    column = pc.fill_null(column.cast("large_string"), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) and offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0], offsets[1:] - offsets[0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000)


def _anchor_rows(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, _, ends = _texts(batch.column("text"))
            anchors, times = np.unique(find_pieces(data, ends, length)[4].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(times)], ["anchor", "times"])

    return run


PIECE = "doc_id long, version long, anchor long, piece binary, start int, strings int, reach int"


def _piece_rows(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, begins, ends = _texts(batch.column("text"))
            text, start, count, at, anchor = find_pieces(data, ends, length)
            raw = memoryview(data)
            digests = [blake2b(raw[i:j], digest_size=16).digest() for i, j in zip(start.tolist(), (start + count + length - 1).tolist())]
            rows = pa.array(text)
            numbers = [pa.array(x.astype(np.int32)) for x in (start - begins[text], count, at - start)]
            own = [batch.column(c).take(rows) for c in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(anchor.view(np.int64)), pa.array(digests, pa.binary()), *numbers], [c.split()[0] for c in PIECE.split(", ")])

    return run


SHOWN = "anchor long, piece binary, copied boolean, different long, reach int, bytes binary"


def _read_pieces(length: int) -> Callable:
    """The bytes of the pieces listed with each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, begins, _ = _texts(batch.column("text"))
            listed = batch.column("listed")
            begin = begins[pc.list_parent_indices(listed).to_numpy()]
            row = pa.RecordBatch.from_struct_array(listed.flatten())
            start = begin + row.column("start").to_numpy()
            raw = memoryview(data)
            shown = [bytes(raw[i:j]) for i, j in zip(start.tolist(), (start + row.column("strings").to_numpy() + length - 1).tolist())]
            names = ["anchor", "piece", "copied", "different", "reach"]
            yield pa.RecordBatch.from_arrays([*(row.column(c) for c in names), pa.array(shown, pa.binary())], [*names, "bytes"])

    return run


MATCH = "piece binary, first int, last int"


def _match_rows(length: int) -> Callable:
    """Runs of strings that other pieces hold too; rows come in order of their anchor."""

    def matches(rows: pa.Table) -> pa.RecordBatch:
        pieces = rows.column("bytes").to_pylist()
        found = repeated_windows(pieces, rows.column("anchor").to_numpy(), rows.column("reach").to_numpy(), length)
        counts = np.array([len(p) - length + 1 for p in pieces])
        first = np.cumsum(counts) - counts
        piece = np.repeat(np.arange(len(pieces)), counts)
        new = np.append(True, piece[1:] != piece[:-1])
        opens = np.flatnonzero(found & (new | ~np.append(False, found[:-1])))
        closes = np.flatnonzero(found & np.append(new[1:] | ~found[1:], True))
        of = piece[opens]
        return pa.RecordBatch.from_arrays([rows.column("piece").take(pa.array(of)).combine_chunks(), pa.array((opens - first[of]).astype(np.int32)), pa.array((closes - first[of]).astype(np.int32))], ["piece", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            anchors = held.column("anchor").to_numpy()
            at = 0
            while len(anchors) - at > PIECES:  # up to the end of the anchor that the last piece belongs to
                stop = int(np.searchsorted(anchors, anchors[at + PIECES - 1], "right"))
                if stop == len(anchors):
                    break
                yield matches(held.slice(at, stop - at))
                at = stop
            held = held.slice(at)
        if held:
            yield matches(held)

    return run


def _string_rows(length: int) -> Callable:
    """The digest of every string of the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for piece, text in zip(batch.column("piece").to_pylist(), batch.column("bytes").to_pylist()):
                digests = [blake2b(text[i : i + length], digest_size=16).digest() for i in range(len(text) - length + 1)]
                places = np.arange(len(digests), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([piece] * len(digests), pa.binary()), pa.array(digests, pa.binary()), pa.array(places)], ["piece", "string", "first"])

    return run


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, version, start, end): byte ranges of ``texts`` (doc_id, version, text) that such strings cover."""
    anchors = texts.select("text").mapInArrow(_anchor_rows(length), "anchor long, times long")
    anchors = materialize(anchors.groupBy("anchor").agg(F.sum("times").alias("times")).filter("times > 1").select("anchor"), "repeated-anchors")
    pieces, _ = split_by_membership(texts.mapInArrow(_piece_rows(length), PIECE), "anchor", anchors)
    pieces = materialize(pieces.join(anchors, "anchor"), "shared-pieces")

    one = F.min(F.struct("doc_id", "version", "start", "strings", "reach")).alias("one")
    kinds = materialize(pieces.groupBy("anchor", "piece").agg((F.count("*") > 1).alias("copied"), one), "different-pieces")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("different")).filter("different > 1")
    listed = kinds.join(several, "anchor").select("one.*", "anchor", "piece", "copied", "different").groupBy("doc_id", "version")
    listed = listed.agg(F.collect_list(F.struct("anchor", "piece", "copied", "different", "start", "strings", "reach")).alias("listed"))
    listed = materialize(listed, "listed-pieces").withColumnsRenamed({"doc_id": "of_id", "version": "of_version"})
    holders, _ = split_by_membership(texts, "version", listed.select("of_version"))
    same = (holders["version"] == listed["of_version"]) & holders["doc_id"].eqNullSafe(listed["of_id"])
    # rows that repeat one id and text hold the same pieces, so each piece is then taken once
    shown = holders.join(listed, same).select("text", "listed").mapInArrow(_read_pieces(length), SHOWN).dropDuplicates(["anchor", "piece"])
    shown = materialize(shown, "piece-texts")

    sorted_ = shown.filter(F.col("different") <= MOST).repartition("anchor").sortWithinPartitions("anchor")
    strings = shown.filter(F.col("different") > MOST).mapInArrow(_string_rows(length), "piece binary, string binary, first int")
    often = strings.groupBy("string").agg(F.count("*").alias("times")).filter("times > 1").select("string")
    matches = sorted_.mapInArrow(_match_rows(length), MATCH).union(strings.join(often, "string").select("piece", "first", F.col("first").alias("last")))
    copied = kinds.filter("copied").select("piece", F.lit(0).alias("first"), (F.col("one.strings") - 1).alias("last"))
    matches = matches.join(copied, "piece", "left_anti").union(copied)
    return pieces.join(matches, "piece").select("doc_id", "version", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))


def _keep(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """The bytes of each text outside its ranges, and how many separate ranges those are."""
    kept, spans = [], []
    for text, start, end in zip(texts, starts, ends):
        data = (text or "").encode()
        upto, number, parts = 0, 0, []
        for i, j in sorted(zip(start, end)) if start is not None else []:
            if i > upto or not number:
                parts.append(data[upto:i])
                number += 1
            upto = max(upto, j)
        kept.append(b"".join([*parts, data[upto:]]))
        spans.append(number)
    return pd.DataFrame({"kept": kept, "spans": spans})


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept_bytes``, what is left of ``text`` as UTF-8 bytes (a cut may split a character), and
    ``removed_runs``, the number of places that were cut. These replace columns of the same names."""
    docs = docs.drop("kept_bytes", "removed_runs")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    found = find_repeats(rows.select("doc_id", "version", "text"), length).groupBy(F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"))
    found = materialize(found.agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated-strings")
    cut, whole = split_by_membership(rows, "version", found.select("of_version"))
    cut = cut.join(found, (cut["version"] == found["of_version"]) & cut["doc_id"].eqNullSafe(found["of_id"]), "left").select("row", "text", "ranges")
    cut = cut.union(whole.select("row", "text", F.lit(None).cast(found.schema["ranges"].dataType)))
    kept = F.pandas_udf(_keep, "kept binary, spans long")("text", "ranges.start", "ranges.end")
    return cut.select("row", kept.alias("out")).select("row.*", F.col("out.kept").alias("kept_bytes"), F.col("out.spans").alias("removed_runs"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes were removed in how many runs, and a digest of the bytes left."""
    done = remove_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    removed = size - F.octet_length("kept_bytes")
    return done.select("doc_id", size.alias("n_bytes"), removed.alias("n_removed"), F.col("removed_runs").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
