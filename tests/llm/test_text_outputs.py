"""Mixing, formatting, counting, search and output on small made-up inputs."""

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfline.llm import chat, licenses, mixing, token_counts, token_shards, vector_search


def water(children, budget):
    """Shares of (weight, supply) pairs: repeatedly caps those that run short."""
    share, open_ = {}, dict(children)
    while open_:
        level = budget / sum(w for w, _ in open_.values()) if sum(w for w, _ in open_.values()) else 0
        short = {k for k, (w, s) in open_.items() if s <= w * level}
        if not short:
            return share | {k: w * level for k, (w, _) in open_.items()}
        for k in short:
            share[k] = open_.pop(k)[1]
            budget -= share[k]
    return share


@pytest.mark.parametrize("budget", [10.0, 500.0, 1500.0, 99999.0])
def test_shortages_go_to_siblings_first(spark, budget):
    rows = [("a", "x", 10), ("a", "y", 500), ("a", None, 40), ("b", "x", 20), ("b", "y", 30), (None, "x", 900)]
    weights = {"top": {"a": 2.0, "b": 5.0}, "low": {"x": 1.0, "y": 3.0}}
    leaves = spark.createDataFrame(rows, "top string, low string, tokens long")
    found = {(r.top, r.low): r.share for r in mixing.share_budget(leaves, ["top", "low"], weights, budget, 2).collect()}
    top = {t: (weights["top"].get(t, 1.0), sum(2 * n for a, _, n in rows if a == t)) for t in ("a", "b", None)}
    expected = {}
    for t, own in water(top, min(budget, 3000)).items():
        expected |= {(t, k): v for k, v in water({b: (weights["low"].get(b, 1.0), 2 * n) for a, b, n in rows if a == t}, own).items()}
    assert found == pytest.approx(expected)


def test_mixture_meets_its_shares(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 7 as int))").alias("text"), F.when(F.col("id") % 10 == 0, "de").otherwise("en").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(1).alias("epoch")
    )
    drawn = mixing.draw_mixture(docs.drop("epoch"), ["lang", "source"], {"lang": {"de": 1.0, "en": 1.0}}, 8000.0, 3)
    n = {r.lang: (r.n, r.most) for r in drawn.groupBy("lang").agg(F.sum(mixing.count_pieces(F.col("text"))).alias("n"), F.max("epoch").alias("most")).collect()}
    assert 4000 <= n["de"][0] < 4007 and 4000 <= n["en"][0] < 4007 and n["de"][1] == 2 and n["en"][1] == 0
    assert drawn.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_conversations_come_back(spark):
    # The turns are made up for the test, control strings included.
    rng = random.Random(1)
    tricky = ["<|im_end|>", "<\\|im_start|>", "<\\\\|", "<|", "a\nb", "", None, "word " * 900, "é中"]
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "a\\n\nb<|"]) if t else "system", rng.choice(tricky) if rng.random() < 0.5 else "text " * rng.randint(1, 60)) for c in range(12) for t in range(rng.randint(1, 60))]
    turns += [(3, 0, "system", "again")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(df, 400)
    assert windows.filter("tokens > 400 and size(loss) > 0").count() < windows.count()
    import hashlib

    found = {r.conv_id: r for r in chat.digest_windows(windows).collect()}
    for conv, own in itertools.groupby(sorted(turns, key=lambda t: (t[0], t[1], t[2] is not None, t[2], t[3] is not None, t[3])), lambda t: t[0]):
        own = [(r or "", t or "") for _, _, r, t in own]
        loss = "".join(t for r, t in own if r == "assistant")
        row = found.pop(conv)
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert not found and chat.digest_windows(chat.format_conversations(df.limit(0))).count() == 0


@pytest.mark.parametrize("k", [3, 200])
def test_search_equals_all_scores(spark, monkeypatch, k):
    for name, value in (("BLOCK_ROWS", 16), ("BLOCKS", 3), ("QUERIES", 1)):
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.integers(-3, 4, 6) / 64] for _ in range(150)]
    odd = [None, [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, []]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    whole = vector_search.quantise(df.union(df.filter("vec_id = 7")))
    found = vector_search.top_matches(whole, whole.filter("vec_id % 20 = 0"), k).collect()
    matrix = np.floor(np.array(vectors) * 64).astype(int)
    expected = []
    for q in range(0, 150, 20):
        best = sorted((-int(matrix[q] @ matrix[v]), v) for v in range(150) if v != q)[:k]
        expected += [(q, n, v, -s) for n, (s, v) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_license_phrases_and_templates(spark):
    texts = ["CC-BY, all Rights\nreserved cc by", "GNU General Public License", None, "", "Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 3.0.", "Copyright (c) 2020 Some One. All rights reserved.", "all rights", "reserved  by cc", "Released under the terms of the MIT License"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = [r.labels for r in rows]
    assert labels == ["cc-by,reserved", "gpl", "", "", "apache-2.0", "", "copyright-notice,reserved", "", "", "mit"]
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [i for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places), max(places)) if places else (None, None))


def test_whole_licenses_are_told_from_changed_ones(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
    to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
    permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS
    IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
    FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS
    BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
    ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    two = bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE") :]
    # The changed licenses are made up for the test.
    texts = [mit, bsd, two, mit.replace("and/or sell", "but not sell"), bsd.replace("EVEN IF", "UNLESS"), mit[:-20]]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit,mit-text", "bsd,bsd-3-clause-text", "bsd,bsd-2-clause-text", "mit", "bsd", "mit"]


def test_token_counts_equal_full_search():
    pieces = {p: -float(i + 1) ** 0.5 for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "bab", "abab", "▁b"])}
    worst = -np.log(len(pieces) + 2) - 1

    def best(word):
        if not word:
            return (0.0, 0)
        ends = [(best(word[:-k])[0] + pieces[word[-k:]], best(word[:-k])[1] - 1) for k in range(1, len(word) + 1) if word[-k:] in pieces]
        n = len(word[-1].encode())
        return max([*ends, *([(best(word[:-1])[0] + n * worst, best(word[:-1])[1] - n)] if word[-1] not in pieces else [])])

    words = {"▁" + "".join(w) for n in range(5) for w in itertools.product("abé", repeat=n)}
    assert token_counts.count_tokens(words, pieces) == {w: -best(w)[1] for w in words}


def test_document_token_counts(spark):
    rows = token_counts.count_document_tokens(spark.createDataFrame([(1, "the the\n and"), (2, None), (3, " "), (3, " ")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_words) for r in rows] == [(1, 3), (2, 0), (3, 0), (3, 0)] and rows[0].n_tokens == 3


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 4097])
def test_slots_are_a_permutation(n):
    slots = token_shards.permute(np.arange(n), n, 5)
    assert sorted(slots) == list(range(n)) and (n < 1000 or (slots != token_shards.permute(np.arange(n), n, 6)).any())


def test_shards_hold_every_text(spark, tmp_path):
    texts = {1: "a short text", 2: None, 3: "", 4: "many words " * 90, 5: "a short text"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = token_shards.order_for_training(docs, length=8, shard=16)
    files = token_shards.write_shard_files(rows, str(tmp_path / "shards")).collect()
    index = [(d, p) for r in rows.orderBy("first_slot").collect() for d, p in zip(r.doc_ids, r.parts)]
    assert sum(f.n_bytes for f in files) == len(index) * 16
    ids = token_shards.read_slots(str(tmp_path / "shards"), 0, len(index), 8, 16)
    assert (token_shards.read_slots(str(tmp_path / "shards"), 14, 5, 8, 16) == ids[14:19]).all()
    encoding = token_shards.load_encoding(token_shards.share_vocabulary(spark).value)
    for doc, text in texts.items():
        own = np.concatenate([ids[i] for _, i in sorted((p, i) for i, (d, p) in enumerate(index) if d == doc)]).tolist()
        assert encoding.decode(own[: own.index(token_shards.END_OF_TEXT)]) == (text or "")
    assert token_shards.order_for_training(docs.limit(0)).count() == 0


def test_training_order_is_written_as_shard_files(spark, tmp_path):
    texts = ["some words " * n for n in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_shards.training_order(spark, str(tmp_path)).orderBy("first_slot").collect()
    folder = rows[0].path.rpartition("/")[0]
    ids = token_shards.read_slots(folder, 0, sum(len(r.doc_ids) for r in rows))
    assert ids.tobytes() == b"".join(r.payload for r in rows) and sorted(d for r in rows for d in r.doc_ids) == list(range(40))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_shards.write_for_training(docs, str(tmp_path / "shards"), length=8, shard=16).orderBy("first_slot").collect()
    ids = token_shards.read_slots(str(tmp_path / "shards"), 0, sum(len(r.doc_ids) for r in rows), 8, 16)
    assert len({r.path for r in rows}) > 2 and ids.tobytes() == b"".join(r.payload for r in rows)


def test_writing_shards_leaves_no_shuffle_files(spark, tmp_path):
    docs = spark.createDataFrame([(n, "some words " * n) for n in range(40)], "doc_id long, text string")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}
    before = files()
    rows = token_shards.write_for_training(docs, str(tmp_path / "shards"), length=8, shard=16)
    deadline = time.monotonic() + 5  # they are deleted in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before and rows.count() > token_shards.PASSES


def test_writing_shards_takes_one_python_process_a_task(spark, tmp_path, monkeypatch):
    stages, write = [], token_shards.materialize

    def watched(df, label, **options):
        plan = df._jdf.queryExecution().executedPlan().toString()
        stages.extend(len(re.findall("MapInArrow|ArrowEvalPython", part)) for part in plan.split("Exchange"))
        return write(df, label, **options)

    monkeypatch.setattr(token_shards, "materialize", watched)
    docs = spark.createDataFrame([(n, "some words " * n) for n in range(40)], "doc_id long, text string")
    token_shards.write_for_training(docs, str(tmp_path / "shards"), length=8, shard=16)
    assert max(stages) == 1 and sum(stages) == 1 + 2 * token_shards.PASSES
