"""Filters on small corpora that the tests make up, against brute force."""

import random

import numpy as np
import pytest
from shelfline.llm import decontamination, repeated_spans, similarity_join, toxicity
from shelfline.llm.words import read_shingles, read_words

WORDS = [a + b for a in "ba de ki lo mu ne po ra su ti".split() for b in "ban der kil lom mun nes pol rat sut tim".split()]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, leaked_id string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + (". " if rng.random() < 0.1 else "") for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, "x", "y") for i, t in enumerate(texts)], DOCS)


def shingle_set(text):
    w = [x for x in "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_words_of_long_and_odd_texts():
    long = ("alpha beta\n" * 150_000) + "x" * 1_500_000
    words = read_words(["Alpha, beta. Gamma", None, "", long, "été İx"])
    assert words.counts.tolist() == [3, 0, 0, 300_001, 2]
    assert words.closes[:2].tolist() == [False, True] and words.starts[:3].tolist() == [0, 7, 13]
    assert len(np.unique(words.hashes)) == 6  # alpha, beta, gamma, x..., and two more
    assert words.hashes[3] == words.hashes[0]
    shingles, counts = read_shingles(["a b c d e f", "a b", "b c d e f", None])
    assert counts.tolist() == [2, 1, 1, 0] and shingles[1] == shingles[3]


def test_leaked_items_equal_brute_force(spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (5, 12, 20, 33, 60, 150)] + ["one two", None, ""]
    texts = [prose(rng, 3000) for _ in range(20)] + [None, "", items[2], items[2]]
    for k, item in enumerate(items[:6]):
        words = texts[k].split(" ")
        texts[k] = " ".join([*words[:777], item.upper(), *words[777:]])
    broken = items[4].split()
    texts[10] += " " + " ".join([*broken[:-2], "other", "end"])
    texts[11] += " " + " ".join(broken[:30])  # half an item is no leak
    table_of_items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_leaked_items(table(spark, texts), table_of_items).collect()}
    sets = [shingle_set(t) for t in texts]
    expected = {}
    for i, item in enumerate(items):
        own = shingle_set(item)
        if own and len(next(iter(own))) == 5:
            expected |= {(d, i): len(own & s) / len(own) for d, s in enumerate(sets) if len(own & s) >= 0.8 * len(own)}
    assert sorted(found) == sorted(expected) and len(found) >= 8
    assert found == pytest.approx(expected)
    kept = decontamination.remove_leaking_documents(table(spark, texts), table_of_items)
    assert kept.columns == table(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontamination.find_leaked_items(table(spark, texts), table_of_items.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_filter_grows_with_its_keys(spark):
    keys = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 30_000)
    for n in (10, 5_000):
        bits = decontamination._build_filter(spark.createDataFrame([(int(k),) for k in keys[:n]], "key long"))
        found = decontamination._find_known(keys.view(np.uint64), np.frombuffer(bits, np.uint8))
        assert set(range(n)) <= set(found.tolist()) and len(found) < n + 30 and len(bits) * 8 >= 32 * n


def test_automaton_equals_edit_distance():
    entries = ["stupid", "clown", "worthless"]
    automaton = toxicity.build_automaton([*entries, "vequ*"])
    rng = random.Random(2)
    words = ["vequ", "vequanto", "veq"]
    for _ in range(3000):
        word = list(rng.choice(entries))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(1, len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "s", "o", "z"])
        words.append("".join(word))
    for word in words:
        state = 1
        for c in word:
            state = automaton.table[state, automaton.letters.get(c, 0)]
        near = [edits(word, e) for e in entries if edits(word, e) <= (len(e) >= 6) and word[0] == e[0]]
        expected = 0 if word.startswith("vequ") else min(near, default=-1)
        assert automaton.edits[state] == expected, word


def test_toxicity_learns_and_separates(spark):
    # The texts, terms and labels are made up for the test.
    rng = random.Random(3)
    texts = [prose(rng, 40) + (" you stupid moron " if i % 3 == 0 else " ") + prose(rng, 40) for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    for word in ("stupid", "moron"):
        assert any(word == term or (term.endswith("*") and word.startswith(term[:-1])) for term in model[0])
    assert toxicity.fit_toxicity(docs.repartition(5, "text"), labels)[0] == model[0]
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 == 0) for i in range(400)) and scored[400] == scored[401] < 0.5
    kept = toxicity.remove_toxic_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(402) if i % 3 or i > 399}
    assert toxicity.remove_toxic_documents(docs, labels.limit(0)).count() == 402


def test_quotation_is_told_from_abuse():
    automaton = toxicity.build_automaton(["stupid"])
    exact, fuzzy, quoted, _ = toxicity.hit_counts(["You stupid thing", "you stuupid", "He wrote “stupid” once", None], automaton).T
    assert (exact > 0).tolist() == [True, False, False, False]
    assert (fuzzy > 0).tolist() == [False, True, False, False] and (quoted > 0).tolist() == [False, False, True, False]


def test_repeated_passages_are_cut_after_the_first(spark):
    rng = random.Random(4)
    passage = "One passage that many texts share, with words enough. It goes on for a second sentence of some length.\n"
    texts = [prose(rng, 50) + ".\n" + passage + prose(rng, 50) for _ in range(6)] + [None, "", prose(rng, 80), passage + passage]
    rows = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[8].text == texts[8] and rows[6].text is None and rows[7].text == ""
    for i in range(1, 6):
        assert rows[i].text == texts[i].replace(passage, "") and rows[i].cut_chars == len(passage) and rows[i].lang == "en"
    assert rows[9].text == ""
    assert repeated_spans.remove_repeated_spans(table(spark, [])).count() == 0


def test_repeated_passages_are_cut_wherever_sentences_begin(spark):
    rng = random.Random(14)
    passage = [rng.choice(WORDS) for _ in range(60)]
    ends = [" ".join(w + "." * (i % n == n - 1) for i, w in enumerate(passage)) for n in (61, 17, 23)]  # the same words in other sentences
    texts = [" ".join(rng.choice(WORDS) for _ in range(n)) + " " + end + " " + prose(rng, 30) for n, end in zip((5, 16, 33), ends)]
    texts += ["0 " * 40, "own " + " ".join(passage[:5]) + " words"]
    rows = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[4].text == texts[4]
    for i in (1, 2):
        assert len(texts[i].split()) - len(rows[i].text.split()) >= 60 - 2 * (repeated_spans.RUN - 1)
        assert rows[i].text.split()[:5] == texts[i].split()[:5] and rows[i].text.split()[-19:] == texts[i].split()[-19:]
    assert rows[3].text == "0 " * repeated_spans.RUN  # the first run stays whole


def test_repeated_short_lines_are_cut(spark):
    rng = random.Random(24)
    lines = "".join(f"{w}\n" for w in rng.sample(WORDS, 10))
    texts = [prose(rng, 30) + ".\n" + lines + prose(rng, 30) for _ in range(3)] + ["one\ntwo\nthree\n"] * 2
    rows = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(table(spark, texts)).collect()}
    assert [rows[i] for i in range(5)] == [texts[0], *(t.replace(lines, "") for t in texts[1:3]), *texts[3:]]


def test_short_phrases_stay(spark):
    rng = random.Random(34)
    phrase, passage = (" ".join(rng.choice(WORDS) for _ in range(n)) for n in (20, 51))
    texts = [f"{prose(rng, 40)}. {phrase}. {prose(rng, 40)}. {passage}. {prose(rng, 40)}" for _ in range(3)]
    docs = spark.createDataFrame([(i, t, [i], "own", "row") for i, t in enumerate(texts)], "doc_id long, text string, spans array<int>, kept string, row string")
    rows = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(docs, 25).collect()}
    assert rows[0].text == texts[0]
    for i in (1, 2):
        assert phrase in rows[i].text and 29 <= len(texts[i].split()) - len(rows[i].text.split()) <= 52
        assert (rows[i].spans, rows[i].kept, rows[i].row) == ([i], "own", "row")


def test_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_SETS", 7)  # so that the large group spans several tiles
    rng = random.Random(5)
    texts = [prose(rng, 120) for _ in range(30)] + ["", None, "a b", "a b", "c"]
    for base, copies, changes in ((0, 40, 1), (1, 5, 3), (2, 6, 0), (3, 6, 5)):
        for _ in range(copies):
            words = texts[base].split(" ")
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in range(20):
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(texts))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.classify_similar(table(spark, texts)).collect()}
    assert found == {i: (label[i], len(near[i])) for i in range(len(texts))}
    kept = similarity_join.keep_one_of_each_class(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert similarity_join.classify_similar(table(spark, [])).count() == 0
