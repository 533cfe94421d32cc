"""The corpus pipeline, stage by stage, on the smallest tables."""

import re

import corpus_pipeline
from shelfline.session import materialize
from shelfline.tables import read_table


def _words(text):
    return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    toxic, clean = ({r.doc_id for r in read_table(spark, small_dir, "labels").where(f"toxic = {label}").collect()} for label in (1, 0))
    items = [_words(r.text) for r in read_table(spark, small_dir, "benchmark").collect()]
    columns, kept = docs.columns, {0: {r.doc_id: r.text for r in docs.collect()}}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = materialize(stage(spark, docs, small_dir), name)
        assert docs.columns == columns
        kept[number] = {r.doc_id: r.text for r in docs.collect()}
        assert kept[number] and kept[number].items() <= kept[number - 1].items()
    gone = kept[0].keys() - kept[1].keys()
    assert not gone & clean and len(gone & toxic) >= 0.5 * len(toxic & kept[0].keys())
    texts = [t for t in kept[2].values() if t]
    assert len(texts) == len(set(texts)) < len([t for t in kept[1].values() if t]) and set(texts) <= set(kept[1].values())
    leaking = lambda texts: [i for i, t in texts.items() if any(item in _words(t) for item in items if len(item.split()) >= 13)]
    assert leaking(kept[2]) and not leaking(kept[3])
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() > 0
