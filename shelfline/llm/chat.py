"""Chat formatting in windows of a token budget.

The turns of a conversation are read in order. Running sums of their tokens choose windows that begin
and end at turns: each holds the conversation's system turn, the last turns before it as far as a
quarter of the budget allows, and the new turns that fit. Only assistant turns that are new in a window
are under its loss mask, so every assistant text is learned once.

Control strings inside texts are escaped by a backslash and come back unchanged. Rows are streamed, so
memory holds one window, however long a conversation is.

Defined results: null texts and roles are empty. Repeated turns are turns of their own, in the order of
turn, role, text. A turn longer than the budget has a window of its own beside the system turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tokenizer import load_encoding, share_vocabulary

BUDGET = 2048
MARKS = 5  # tokens that the marks of a turn take
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
WINDOWS = "conv_id long, window long, text string, loss array<struct<start:long,end:long>>, repeated int, tokens long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, windows long"


def escape(text: str) -> str:
    """``text`` without control strings: ``<|`` gets a backslash inside, and so do its escaped forms."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _window(conv: int, number: int, fixed: list, new: list) -> dict:
    """One output row from turns (role, text, tokens): ``fixed`` ones are repeated, ``new`` ones learned."""
    parts, loss, at = [], [], 0
    for k, (role, text, _) in enumerate([*fixed, *new]):
        head, body = f"<|im_start|>{escape_role(role)}\n", escape(text)
        if k >= len(fixed) and role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "<|im_end|>\n"]
        at += len(head) + len(body) + len(parts[-1])
    return {"conv_id": conv, "window": number, "text": "".join(parts), "loss": loss, "repeated": len(fixed), "tokens": sum(t[2] for t in [*fixed, *new])}


def _windows(ranks, budget: int) -> callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoding = load_encoding(ranks.value)
        conv, number, system, fixed, new, total = object(), 0, [], [], [], 0
        for batch in batches:
            for of, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if of != conv:
                    if new:
                        yield _window(conv, number, fixed, new)
                    conv, number, system, fixed, new, total = of, 0, [], [], [], 0
                role, text = role or "", text or ""
                turn = (role, text, len(encoding.encode_ordinary(text)) + MARKS)
                if new and total + turn[2] > budget:
                    yield _window(conv, number, fixed, new)
                    number += 1
                    base, history = sum(t[2] for t in system), []
                    past = [*fixed[len(system) :], *new] if number > 1 else new[len(system) :]
                    for old in reversed(past):  # whole turns, the latest first
                        length = old[2] + sum(t[2] for t in history)
                        if length > budget // 4 or base + length + turn[2] > budget:
                            break
                        history.insert(0, old)
                    fixed, new = [*system, *history], []
                    total = sum(t[2] for t in fixed)
                elif not new and role == "system":
                    system = [turn]
                new.append(turn)
                total += turn[2]
        if new:
            yield _window(conv, number, fixed, new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("repeated", pa.int32()), ("tokens", pa.int64())])
        held = []
        for row in rows(batches):
            held.append(row)
            if len(held) == 200:
                yield pa.RecordBatch.from_pylist(held, kind)
                held = []
        yield pa.RecordBatch.from_pylist(held, kind)

    return run


def format_conversations(turns: DataFrame, budget: int = BUDGET, vocabulary: str | None = None) -> DataFrame:
    """Windows of the conversations (conv_id, turn, role, text): text, the character ranges under the
    loss mask, how many of the first turns are repeated, and the number of tokens."""
    ranks = share_vocabulary(turns.sparkSession, vocabulary)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(_windows(ranks, budget), WINDOWS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, now = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or row["conv_id"] != now["conv_id"]:
                done += [now] if now else []
                now = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0, "windows": 0}
            for role, text in _TURN.findall(row["text"])[row["repeated"] :]:
                now["n_turns"] += 1
                now["turns"].update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
            for span in row["loss"]:
                text = unescape(row["text"][span["start"] : span["end"]])
                now["loss_chars"] += len(text)
                now["loss"].update(text.encode())
            now["formatted_chars"] += len(row["text"])
            now["windows"] += 1
    done += [now] if now else []
    rows = [{**{k: v for k, v in d.items() if k not in ("turns", "loss")}, "turns_sha256": d["turns"].hexdigest(), "loss_sha256": d["loss"].hexdigest()} for d in done]
    names = [c.split()[0] for c in DIGESTS.split(", ")]
    kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
    yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))


def digest_windows(windows: DataFrame) -> DataFrame:
    """Reads the turns and the learned text of each conversation back from its windows: numbers and
    SHA-256 digests that show whether formatting lost or changed anything."""
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(_digests, DIGESTS)
