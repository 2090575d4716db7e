"""The convolutional quality network: accuracy on texts it has not seen, and scores that depend on the text alone."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rollcall.llm import quality_model


@pytest.fixture(scope="module")
def texts():
    # Invented texts: prose of made-up words, and the same with symbols strewn in.
    rng = random.Random(11)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(300)]
    made = []
    for i in range(360):
        good = i % 3 > 0
        made.append((i, " ".join(w if good or rng.random() < 0.6 else w + rng.choice(["%%%", "###", "|"])
                                 for w in rng.choices(words, k=rng.randrange(20, 400))), int(good)))
    return made


@pytest.fixture(scope="module")
def network(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in texts[:240]), (None, 1), (9999, 0), (5, None)], "doc_id long, quality int")
    return quality_model.learn(quality_model.learning_sample(docs, labels))


def score(spark, network, rows):
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").coalesce(1)
    return [(r.doc_id, r.score) for r in quality_model.quality_scores(docs, network).collect()]


def test_held_out_texts(spark, texts, network):
    got = dict(score(spark, network, [(i, t) for i, t, _ in texts[240:]]))
    assert np.mean([(got[i] >= 0.3) == q for i, _, q in texts[240:]]) > 0.95


def test_a_text_scores_the_same_beside_any_other(spark, texts, network):
    odd = [(1, None), (2, ""), (3, "x"), (4, "é 漢"), (5, "%" * 700), (6, texts[1][1] * 60), (6, texts[1][1] * 60), (None, "no id")]
    together = score(spark, network, odd)
    assert [i for i, _ in together] == [i for i, _ in odd]
    assert together == [score(spark, network, [row])[0] for row in odd]
    assert together[0][1] == together[1][1] and all(0 <= s <= 1 for _, s in together)


def test_chunks_cover_the_whole_text(network, texts):
    long = (texts[1][1] * 9)[:5000].encode()
    codes, starts = quality_model.padded(np.frombuffer(long, np.uint8), np.array([0, len(long)]))
    peaks = quality_model.chunk_peaks(network.filters, codes, starts)
    size, half = quality_model.CHUNK_BYTES, quality_model.CHUNK_BYTES // 2
    assert peaks.begin.tolist() == list(range(0, len(codes) - half, half))
    for begin, values in zip(peaks.begin, peaks.values, strict=True):
        places = range(begin, min(begin + size, len(long)))
        plain = [sum(network.filters[k][codes[p + k]] for k in range(quality_model.WIDTH)) for p in places]
        assert np.allclose(values, np.maximum(np.max(plain, axis=0), 0), atol=1e-4)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, quality int")
    assert quality_model.learn(none) is None
    assert score(spark, None, [(1, "a")]) == [(1, 0.5)]
    assert score(spark, None, [(1, "a")][:0]) == []
