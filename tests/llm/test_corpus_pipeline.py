"""The stages one by one and the whole run, on documents made up for this test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # no real key
EXTRA = "score double, secrets string, lang_pred string, label long, column_0 string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    words = {"en": "the of and house water with from that was is".split(), "de": "der und nicht haus wasser mit von das ist ein".split()}
    made = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(w + rng.choice("abcdefgh") * (rng.random() < 0.5) for w in rng.choices(words[lang], k=80)) + "."
        made.append((i, text, lang))
    made += [(200, made[0][1], "en"), (201, made[3][1] + " ende", "de"), (202, None, "en"), (203, "12 34", "en"), (204, "too short", "en"),
             (205, f"{made[5][1][:300]} token = {KEY} {made[7][1][:200]}", "de")]
    rows = [(i, text, lang, "site", len(text or ""), 0.5, "kept", "kept", 7, "kept") for i, text, lang in made]
    return spark.createDataFrame([*rows, rows[8]], f"doc_id long, text string, lang string, source string, n_chars int, {EXTRA}")


def test_stages_keep_what_they_should(spark, docs):
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, "").cache()
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert {tuple(r)[5:] for r in after.collect()} == {(0.5, "kept", "kept", 7, "kept")}, name
        assert stage(spark, docs.limit(0), "").collect() == []
        before = after
    rows = {r.doc_id: r for r in before.collect()}
    assert before.count() == len(rows) and rows.keys() == {*range(120), 205}
    assert KEY not in rows[205].text and "[SECRET]" in rows[205].text and rows[205].n_chars == len(rows[205].text)


def test_the_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == {*range(120), 205}
    assert sum(r.length for r in rows) <= 2048 * len({r.sequence_id for r in rows})
